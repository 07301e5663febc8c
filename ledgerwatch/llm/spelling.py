"""Group spelling variants: words one edit apart, and the common form each rare one stands for.

Two words that differ by one inserted, deleted or replaced letter have almost the same letter
counts: the squared distance of the two count vectors is at most two. That distance is what a
matrix product of count vectors gives for whole blocks of words at once, so numpy rules out
nearly all pairs before any letters are compared in order.

Blocks hold words of one length and the next longer one. They are cut further by the halves of
the words, because an edit leaves one half as it is; so the work grows with the number of words
that share half their letters, and not with the square of the vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table
from ledgerwatch.sources.scratch import store

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _LOWER)
#: Letters of all words that one task compares with each other.
_BLOCK_LETTERS = 1 << 16
#: Blocks of fewer words and letters are compared together.
_SMALL, _SMALL_LETTERS = 128, 1 << 14
#: Distances held at once.
_CELLS = 1 << 21
#: Distinct words a task counts before it hands them on.
_COUNTED = 200_000


def count_words(documents: DataFrame, least_length: int = 7, least_count: int = 2, misprint_every: int = 31) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in the texts of ``documents`` (doc_id, text).

    A word is an unbroken run of Latin letters, with A-Z in lower case. One in
    ``misprint_every`` pairs of document and word loses a letter, chosen by a checksum of the
    pair, which stands for the scanning errors that the grouping has to undo; 0 leaves all
    words as they are. Words that are shorter than ``least_length`` or rarer than
    ``least_count`` are left out. A NULL text has no words and repeated rows count again.
    """
    run = re.compile(rf"[A-Za-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                name = f"{doc_id.as_py()}:"
                for raw, n in Counter(run.findall(text.as_py() or "")).items():
                    word = raw.translate(_TO_LOWER)
                    if misprint_every:
                        checksum = zlib.crc32((name + word).encode())
                        if checksum % misprint_every == 0:
                            at = checksum % len(word)
                            word = word[:at] + word[at + 1 :]
                    found[word] += n
                if len(found) > _COUNTED:
                    yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found = Counter()
        yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").filter("text is not null")
    counts = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word with the blocks in which it is compared: ``word``, ``n``, ``unit``, ``band``, ``side``, ``part`` and ``mixed``.

    Band L compares words of length L with each other and with those of length L + 1. Side 0
    holds words with the same first half, side 1 those with the same rest. A block with too
    many letters for one task is dealt into parts, and every two parts meet in a unit.
    """
    length = F.char_length("word")
    keys = []
    for band, skipped in ((length, 0), (length - 1, 1)):  # a longer word has one letter more in the middle
        half = F.floor(band / 2).cast("int")
        keys.append(F.struct(band.alias("band"), F.lit(0).alias("side"), F.substr("word", F.lit(1), half).alias("half")))
        keys.append(F.struct(band.alias("band"), F.lit(1).alias("side"), F.substr("word", half + 1 + skipped).alias("half")))
    keyed = words.select("word", "n", F.explode(F.array(*keys)).alias("k")).select("word", "n", "k.band", "k.side", F.xxhash64("k.band", "k.side", "k.half").alias("block"))
    parts = keyed.groupBy("block").agg(F.ceil(F.sum(F.char_length("word")) / _BLOCK_LETTERS).cast("int").alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = keyed.join(parts, "block", "left").withColumns({"part": F.coalesce(part, F.lit(0)), "other": meets})
    unit = F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select("word", "n", "band", "side", unit.alias("unit"), "part", (F.col("part") != F.col("other")).alias("mixed"))


def near_in_block(words: list[str], unit: np.ndarray, band: int, side: int, part: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words of the same unit that are exactly one edit apart.

    Where both halves of two words agree, the pair belongs to side 0. A part meets itself only in
    its own unit; in a ``mixed`` one, words are compared with those of the other part.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(size) - size, size)
    ahead, back = np.zeros((2, len(words), band + 2), np.uint8)  # from the first and from the last letter on
    ahead[row, place] = letters
    back[row, size[row] - 1 - place] = letters
    # letters that share a column can only bring two words closer, so no pair is lost
    counts = np.bincount(row * 32 + (letters & 31), minlength=len(words) * 32).reshape(-1, 32).astype(np.float64)
    squares = (counts**2).sum(axis=1)
    short = np.flatnonzero(size == band)
    found = [np.empty((2, 0), np.int64)]
    for some in np.array_split(short, len(short) * len(words) // _CELLS + 1):
        distance = squares[some, None] + squares - 2 * (counts[some] @ counts.T)
        a, b = np.nonzero(distance <= 2)
        found.append(np.stack([some[a], b]))
    a, b = np.concatenate(found, axis=1)
    keep = (unit[a] == unit[b]) & ((size[b] > band) | (a < b)) & (~mixed[a] | (part[a] != part[b]))
    a, b = a[keep], b[keep]
    # for different words, the first place where they differ is where their common beginning ends
    start, end = (np.argmax(m[a] != m[b], axis=1) for m in (ahead, back))
    near = start + end >= size[b] - 1
    if side == 1:
        near &= start < band // 2
    return a[near], b[near]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct ``word``, ``n``) that are one edit apart, in both directions.

    Returns ``word``, ``n``, ``near`` and ``near_n``. Words must consist of characters up to U+00FF.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(group: pa.Table) -> pa.RecordBatch:
            word, n = group.column("word").to_pylist(), group.column("n").to_numpy()
            band, side = group.column("band")[0].as_py(), group.column("side")[0].as_py()
            unit, part, mixed = (group.column(c).to_numpy() for c in ("unit", "part", "mixed"))
            a, b = near_in_block(word, unit, band, side, part, mixed)
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            names = pa.array(word, pa.string())
            return pa.record_batch([names.take(pa.array(a)), pa.array(n[a]), names.take(pa.array(b)), pa.array(n[b])], ["word", "n", "near", "near_n"])

        def ready(last: bool) -> Iterator[pa.RecordBatch]:
            """Compare what is complete: everything at the end, else all but the last unit."""
            rows = pa.Table.from_batches(held)
            keys = np.stack([rows.column(c).to_numpy() for c in ("band", "side", "unit")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            kinds = np.append(True, (keys[:2, starts[1:]] != keys[:2, starts[:-1]]).any(axis=0))
            ends = np.append(starts[1:], rows.num_rows)
            begin = 0
            for i, end in enumerate(ends):
                closing = i + 1 == len(ends)
                if closing and not last:
                    break
                if closing or kinds[i + 1] or end - begin >= _SMALL or (end - begin) * keys[0, begin] >= _SMALL_LETTERS:
                    if end - begin > 1:
                        yield pairs(rows.slice(begin, end - begin))
                    begin = int(end)
            held[:] = rows.slice(begin).to_batches()

        waiting = 0
        for batch in batches:
            held.append(batch)
            waiting += batch.num_rows
            if waiting >= 20_000:
                yield from ready(last=False)
                waiting = 0
        if held:
            yield from ready(last=True)

    dealt = _blocks(words).repartition("unit").sortWithinPartitions("band", "side", "unit")
    return dealt.mapInArrow(compare, "word string, n bigint, near string, near_n bigint")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The common form of every word of ``words`` (distinct ``word`` with its count ``n``).

    A word's ``form`` is the most frequent word one edit away (of equally frequent ones the
    first in code-point order), if that is at least ``times`` as frequent as the word itself.
    ``root`` follows the forms to the last one, or is the word itself; ``n_near`` counts all
    words one edit away and ``form_n`` is the form's count. Every word stays; an empty table
    gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its word, or forms could run in circles")
    words = store(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    around = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(around, "word", "left")
    common = -F.col("best.less") >= times * F.col("n")
    found = store(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the way covered, and a way has no more steps than n has digits
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        stepped = store(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all longer words of the documents."""
    return spelling_variants(count_words(read_table(spark, folder, "documents")))
