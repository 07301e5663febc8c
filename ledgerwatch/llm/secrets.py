"""Find credentials in texts and tell them from harmless strings, in column expressions only.

Patterns propose strings that could be credentials: long unbroken ones, and whatever follows
a word such as "password". A random forest then judges each one
by its length, its character transitions, how much of it is made of dictionary words, the
path it was found under and the words next to it. The forest is trained on labelled
findings; :func:`starter_findings` makes a first set for teams that have none of their own.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table, small_side
from ledgerwatch.sources.scratch import store

#: Unbroken strings of at least 16 characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{16,}+={0,2}"
#: Words that announce a credential, also within a name such as api_key or tokenValue.
_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|key)"
#: Such a word with what leads on to its value (group 1, an opening quote is group 2) and the value
#: (group 3): up to the closing quote, else up to white space, a closing tag or the next assignment.
NAMED = (
    rf"({_NAME}(?i:s)?(?:[A-Z0-9_]\w*+)?+(?=[\s\\\"'`\])>(:=])(?:\\?[\"'`])?+[\])>(]?+\s*+(?:(?::=|=>|->|={{1,3}}|:)\s*+|(?i:is|was)\s++)?+(\\?[\"'`])?+)"
    rf"(?!\\?[\"'`]|{_NAME}(?i:s)?[\s:=])"
    r"((?<=[\"'`])[^\r\n]+?(?=(?<!\\)\2)|\S+?(?=[.,;:)\]}>\"'`\\]{0,3}(?:\s|\z)|[,;&]\w++\\?[\"']?[:=]|</))"
)
MASK = "[SECRET]"

# Words that tell a made-up or descriptive string from a random one.
_DICTIONARY = (
    "account address article backup build change client config content custom data date default demo document example file first "
    "guide header heading here image index item label last left library line link list local main message module name number object "
    "option order page part placeholder private process product public release report request response result right sample section "
    "server service session size source start state status string style system table test text time title type update user value "
    "version view week window with world year your"
).split()
# Words people build passwords from, and words that follow "key" or "token" in prose and code.
_NAMES = "summer winter spring autumn monday friday dragon monkey london paris berlin tiger shadow hunter master sunshine football welcome qwerty admin letme orange purple silver horse battery staple".split()
_PROSE = (
    "a about all and are as at be been by can count expired false for from has have here if in into invalid is it its length limit management "
    "missing must no none not null of on or points required role so string that the their them then there they this to true type undefined used "
    "value was we were when which will with you features findings ingredients players component figures moments takeaways difference element "
    "elements word words stage areas issues questions reasons factors"
).split()
_COMMON_PAIRS = "an ar at ed en er es ha he hi in is it le nd ng nt of on or ou re se st te th ti to ve".split()
_FEATURES = ("length", "class_changes", "common_pairs", "dictionary", "distinct", "digits", "capitals", "symbols", "code", "test_path", "secret_before", "assigned_before", "checksum_before")


def find_candidates(documents: DataFrame, path: str = "source", context: int = 40) -> DataFrame:
    """Distinct candidate strings of each text: ``row``, ``doc_id``, ``path``, ``candidate`` and ``before``.

    ``before`` lists what stands in front of each occurrence of the candidate, and ``row``
    numbers the documents. A NULL or empty text has no candidates.
    """
    between = F.transform(F.split("text", CANDIDATE), lambda t: F.right(t, F.lit(context)))
    unbroken = F.arrays_zip(between.alias("before"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate"))
    before_named = F.transform(F.regexp_extract_all("text", F.lit(NAMED), F.lit(1)), lambda t: F.right(t, F.lit(context)))
    named = F.arrays_zip(before_named.alias("before"), F.regexp_extract_all("text", F.lit(NAMED), F.lit(3)).alias("candidate"))
    return (
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text")
        .select("row", "doc_id", "path", F.inline(F.concat(unbroken, named)))
        .filter("candidate is not null")  # what follows the last one
        .groupBy("row", "doc_id", "path", "candidate")
        .agg(F.collect_set("before").alias("before"))
    )


def _with_features(findings: DataFrame) -> DataFrame:
    c, before = F.col("candidate"), F.lower("before")
    length = F.char_length(c).cast("double")
    share = lambda pattern, text=c: F.regexp_count(text, F.lit(pattern)) / length
    columns = {
        "length": length,
        "class_changes": share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "common_pairs": share(f"(?=({'|'.join(_COMMON_PAIRS)}))", F.lower(c)),
        "dictionary": 1 - F.char_length(F.regexp_replace(F.lower(c), "|".join(_DICTIONARY), "")) / length,
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / length,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share(r"[^\p{L}\p{N}\s]"),
        "code": c.rlike(r"^[$<{%(\[*.]|[(){}\[\]]|^\w*[a-z]\.[a-z]").cast("double"),
        "test_path": F.lower("path").rlike("test|example|sample|fixture|mock|docs?/").cast("double"),
        "secret_before": before.rlike(r"(secret|token|passw(or)?d?|passphrase|pwd|credential|auth|key)s?\W{0,12}((is|was)\W{1,12})?$").cast("double"),
        "assigned_before": before.rlike(r"[:=>]\W{0,12}$|\W(is|was)\W{1,12}$").cast("double"),
        "checksum_before": before.rlike(r"(sha\d*|md5|checksum|commit|integrity|revision|digest|uuid|id)\W{0,12}$").cast("double"),
    }
    return VectorAssembler(inputCols=list(columns), outputCol="_features", handleInvalid="keep").transform(findings.withColumns(columns))


def starter_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Made-up findings with a ``label``: 1 for the usual forms of credentials, 0 for look-alikes.

    All values are drawn from hashes of the row number, so none of them is in use anywhere.
    """
    n = F.col("id")
    hexes = F.sha2(n.cast("string"), 256)
    other = F.sha2(F.concat(F.lit("other"), n.cast("string")), 256)
    base36 = lambda start, text=hexes: F.lpad(F.conv(F.substring(text, start, 12), 16, 36), 10, "7")
    capitals = F.concat(base36(1), base36(13))
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "=", "")
    digits = F.lpad(F.conv(F.substring(hexes, 1, 14), 16, 10), 17, "4")
    pick = lambda values, part: F.element_at(F.split(F.lit("\t".join(values)), "\t"), (F.pmod(F.xxhash64(n, F.lit(part)), F.lit(len(values))) + 1).cast("int"))
    word = lambda part: pick(_DICTIONARY, part)
    named = pick(["password=", "token = \"", "api_key: ", "secret=", "auth_token: '", "PRIVATE_KEY=", "client secret is "], "named")
    plain = pick(["see the ", "and then, ", "of ", "", "\n", "from here: ", "call ", "in "], "plain")
    summed = pick(["sha256:", "commit ", "checksum = ", "integrity: ", "uuid: ", "revision "], "summed")
    loose = pick(["the key ", "each token ", "a secret ", "key ", "tokens ", "password ", "keys (", "token is ", "The password was "], "loose")
    letters = F.translate(mixed, "0123456789+/", "qwzKxvJtRpGm")
    broken = F.translate(mixed, "abcdXYZ", "!#$%&*@")
    name = F.concat(F.initcap(pick(_NAMES, "name")), F.substring(digits, 3, 4))
    join = pick(["-", "!", "_", "."], "join")
    some = lambda text, low, high: F.substr(text, F.lit(1), (F.pmod(F.xxhash64(n, F.lit("size")), F.lit(high - low + 1)) + low).cast("int"))
    kinds = [  # (label, what stands before, the string)
        (1, plain, F.concat(F.lit("AKIA"), F.substring(capitals, 1, 16))),
        (1, named, F.concat(F.lit("AKIA"), F.substring(capitals, 1, 16))),
        (1, named, some(hexes, 16, 64)),
        (1, named, some(mixed, 20, 43)),
        (1, plain, F.concat(F.lit("ghp_"), F.substring(F.regexp_replace(mixed, r"[+/]", "x"), 1, 36))),
        (1, named, F.concat(F.lit("sk_live_"), some(mixed, 20, 32))),
        (0, plain, F.substring(digits, 1, 16)),
        (0, plain, F.concat(F.lit("20"), F.substring(digits, 1, 6), F.lit("T"), F.substring(digits, 7, 6), F.lit("00Z"))),
        (0, summed, some(hexes, 32, 64)),
        (0, pick(["", "id=", "uuid: "], "id"), F.regexp_replace(F.substring(other, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")),
        (0, plain, F.concat_ws("-", word("a"), word("b"), word("c"), F.substring(digits, 1, 4))),
        (0, plain, F.concat(word("a"), F.substring(digits, 1, 2), F.initcap(word("b")), F.initcap(word("c")), word("d"))),
        (0, named, F.concat_ws("_", F.lit("your"), word("a"), word("b"), F.lit("here"), F.substring(digits, 1, 3))),
        (0, named, F.concat(F.repeat(pick(["x", "0", "ab", "X"], "x"), 16), F.lit("1"))),
        (1, named, F.concat(name, pick(["!", "", "#", "?", "$"], "end"))),
        (1, named, F.concat(F.lower(name), pick(["!", "", "_", "*"], "end"))),
        (1, named, some(letters, 8, 40)),
        (1, named, F.lower(some(letters, 8, 32))),
        (1, named, some(broken, 6, 24)),
        (1, named, F.concat(pick(_NAMES, "a"), join, pick(_NAMES, "b"), join, pick(_NAMES, "c"), F.substring(digits, 1, 2))),
        (0, loose, pick(_PROSE, "prose")),
        (0, loose, word("a")),
        (0, named, pick(_PROSE, "prose")),
        (0, named, F.concat(pick(["get", "read_", "os.", "self.", "config."], "call"), F.initcap(word("a")), pick(["()", "(name)", "[0]", "(", ".value"], "close"))),
        (0, named, F.concat(pick(["${", "<", "{{", "%("], "open"), word("a"), pick(["}", ">", "_name}", ")s"], "close"))),
        (0, named, F.concat(F.lit("your_"), word("a"))),
        (0, named, F.concat(pick(["get", "read", "load", "self.", "ask_", "env."], "verb"), pick(["Password", "Secret", "Token", "Key", "Credential", "Input"], "what"), pick(["(", "()", "(x)", "[i]"], "end"))),
        (0, named, pick(["****", "xxxx", "...", "0", "1", "-", "|", "12", "//", "{", "["], "blank")),
    ]
    chosen = F.element_at(F.array(*[F.struct(F.lit(float(y)).alias("label"), b.alias("before"), c.alias("candidate")) for y, b, c in kinds]), (n % len(kinds) + 1).cast("int"))
    path = pick(["src/app.py", "tests/fixture.json", "", "config/prod.env", "docs/guide.md", "web"], "path")
    return spark.range(rows).select(path.alias("path"), chosen.alias("f")).select("path", "f.*").filter(F.col("candidate").rlike(CANDIDATE) | F.concat("before", "candidate").rlike(NAMED))


def train_secret_forest(findings: DataFrame, trees: int = 24, depth: int = 8, seed: int = 11) -> RandomForestClassificationModel:
    """Forest fitted on labelled findings: path, before, candidate and a ``label`` of 0 or 1.

    The findings and their features are stored first, because fitting passes over them many times.
    """
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    findings = store(findings.filter("label is not null").select("path", "before", "candidate", "label"), "findings")
    return forest.fit(store(_with_features(findings).select("_features", "label"), "finding-features"))


def score_findings(findings: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``findings`` with the ``probability`` that each is a real credential."""
    added = {"_features", "rawPrediction", "prediction", "probability", *_FEATURES}
    judged = forest.transform(_with_features(findings))
    return judged.select(*[c for c in findings.columns if c not in added], vector_to_array("probability")[1].alias("probability"))


def score_candidates(candidates: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``row``, ``doc_id`` and ``candidate`` with the highest ``probability`` of all occurrences in the text."""
    scored = score_findings(candidates.withColumn("before", F.explode("before")), forest)
    return scored.groupBy("row", "doc_id", "path", "candidate").agg(F.max("probability").alias("probability")).drop("path")


def secret_findings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate string of all documents with the forest's verdict.

    A string counts once per text, as its most suspicious occurrence does. The string itself
    is not returned, only its digest and its first four characters.
    """
    forest = train_secret_forest(starter_findings(spark))
    return score_candidates(find_candidates(read_table(spark, folder, "documents")), forest).select(
        "doc_id",
        F.sha2("candidate", 256).alias("candidate_sha256"),
        F.substring("candidate", 1, 4).alias("starts_with"),
        F.char_length("candidate").alias("length"),
        "probability",
        (F.col("probability") >= 0.5).alias("is_secret"),
    )


def redact_secrets(documents: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``documents`` with every credential in ``text`` replaced by a mask and ``n_chars`` counted anew.

    All rows and columns stay, repeated rows and those without an id too. NULL texts and texts
    without credentials are unchanged, and an empty table stays empty.
    """
    key = F.xxhash64("text")
    secrets = (
        score_candidates(find_candidates(documents.withColumn("doc_id", key)), forest)
        .filter("probability >= 0.5")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.sort_array(F.collect_set(F.struct(F.char_length("candidate").alias("n"), "candidate")), asc=False).alias("found"))
    )
    secrets = store(secrets, "secrets")

    def pattern(s: Column) -> Column:
        """The string itself; a short one only where it is not part of a longer word."""
        literal = F.concat(F.lit(r"\Q"), F.replace(s.candidate, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.when(s.n >= 16, literal).otherwise(F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal, F.lit(r"(?![\p{L}\p{N}])")))

    rows = documents.select(key.alias("key"), F.struct("*").alias("row")).join(small_side(secrets, secrets.count()), "key", "left")
    clean = F.regexp_replace("row.text", F.array_join(F.transform("found", pattern), "|"), F.lit(MASK))
    changed = {"text": clean, "n_chars": F.char_length(clean).cast("long")}
    masked = lambda c: F.when(F.col("found").isNotNull(), changed[c]).otherwise(F.col("row")[c]) if c in changed else F.col("row")[c]
    return rows.select(*[masked(c).alias(c) for c in documents.columns])
