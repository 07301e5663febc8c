import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.secrets import MASK, find_candidates, redact_secrets, score_candidates, score_findings, starter_findings, train_secret_forest
from tests.llm import odd

# made-up credentials: none of these strings was ever in use
KEY = "AKIA" + "Q7ZK3MWP5RTX2VNB"
TOKEN = "9f3b7c1e5a2d8f4069b3c7e1a5d2f8b40c6e9a17"


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(starter_findings(spark))


def test_held_out_accuracy(spark, forest):
    rows = score_findings(starter_findings(spark, 9000).withColumn("n", F.monotonically_increasing_id()), forest)
    later = rows.orderBy(rows.n.desc()).limit(2000).collect()
    assert sum((r["probability"] >= 0.5) == (r["label"] == 1) for r in later) > 0.97 * len(later)


def test_masks_secrets_and_nothing_else(spark, forest):
    texts = [
        f"use {KEY} and\n{KEY}, then token = \"{TOKEN}\" ok",
        "card 4929123412341234, commit " + TOKEN,
        None,
        "",
        "plain words only, extraordinarily-long-hyphenated-words too",
        "word " * 30_000 + f"password={TOKEN[:18]}",
    ]
    docs = odd.documents(spark, texts).withColumnRenamed("lang", "label")
    out = redact_secrets(docs, forest)
    assert out.columns == docs.columns and out.count() == docs.count()
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in out.collect()}
    assert got[0][0] == f"use {MASK} and\n{MASK}, then token = \"{MASK}\" ok"
    assert got[0][1] == len(got[0][0])
    assert got[5][0].endswith(f"password={MASK}")
    for i in (1, 2, 3, 4):
        assert got[i] == (texts[i], None if texts[i] is None else len(texts[i]))


def test_candidates_once_per_text(spark):
    docs = odd.documents(spark, [f"{KEY} {KEY} x{TOKEN}", None])
    rows = find_candidates(docs).collect()
    assert sorted(r["candidate"] for r in rows) == sorted([KEY, "x" + TOKEN])
    assert find_candidates(docs.limit(0)).count() == 0


def test_judges_every_occurrence(spark, forest):
    # made-up texts: the same string as a checksum first and as a credential later
    docs = odd.documents(spark, [f"commit {TOKEN}\nthen token = \"{TOKEN}\"", f"commit {TOKEN}, revision {TOKEN}"])
    got = {r["doc_id"]: r["text"] for r in redact_secrets(docs, forest).collect()}
    assert got[0] == f"commit {MASK}\nthen token = \"{MASK}\""
    assert TOKEN in got[1] and MASK not in got[1]


def test_masks_short_and_broken_values_after_credential_words(spark, forest):
    # made-up credentials
    texts = {
        "login with password=Summer2024! today": f"login with password={MASK} today",
        'token: "kqXwPzRtvBnmLsGh", next': f'token: "{MASK}", next',
        "pwd = x7$Kp!q#9w\nSummers": f"pwd = {MASK}\nSummers",
        '{"password": "tr0ub4dor&3,x", "user": "ann"}': f'{{"password": "{MASK}", "user": "ann"}}',
        "The key points are simple. Each token is used once, and the password is required.": None,
        "password = getPassword(), token=${TOKEN}, the secret of good bread": None,
    }
    got = {r["doc_id"]: r["text"] for r in redact_secrets(odd.documents(spark, list(texts)), forest).collect()}
    for i, (text, masked) in enumerate(texts.items()):
        assert got[i] == (masked or text)


def test_keeps_columns_of_any_name(spark, forest):
    docs = odd.documents(spark, ["password=Summer2024! today", "", None])  # made-up credential
    docs = docs.selectExpr("*", "'a' as key", "'b' as found", "'c' as row", "'d' as probability")
    got = redact_secrets(docs, forest)
    assert got.columns == docs.columns
    assert {tuple(r)[5:] for r in got.collect()} == {("a", "b", "c", "d")}
    first = got.filter("doc_id = 0").first()
    assert first["n_chars"] == len(first["text"]) == len(f"password={MASK} today")


def test_proposes_whatever_follows_a_credential_word(spark):
    # made-up credentials
    docs = odd.documents(spark, ["the secret key is ab. pwd:c token='d e!' password=\"\" api_key=f&user=g <token>h</token>"])
    assert {r["candidate"] for r in find_candidates(docs).collect()} == {"ab", "c", "d e!", "f", "h"}


def test_finds_the_credentials_of_documents(spark, forest, folder_sf001):
    """Hexadecimal values assigned to a credential word in the documents; few other words are taken for secrets."""
    docs = spark.read.parquet(os.path.join(folder_sf001, "documents.parquet"))
    assigned = re.compile(r"""\b(?:token|password|secret|api_key)\s*=\s*["']([0-9a-f]{32,64})["']""")
    want = {(r["doc_id"], value) for r in docs.collect() for value in assigned.findall(r["text"] or "")}
    scored = score_candidates(find_candidates(docs), forest).collect()
    found = {(r["doc_id"], r["candidate"]) for r in scored if r["probability"] >= 0.5}
    assert len(want) >= 10 and len(want & found) >= 0.9 * len(want)
    plain = [c for _, c in found if c.isalpha() and c.islower()]
    assert len(plain) <= 0.1 * len(found)
