"""Find benchmark passages in training documents with a positional inverted index.

The index lists, for every word of the benchmark, the positions at which each document has it. A
benchmark item is cut into windows of consecutive words. To look one up, the position lists of
its words are shifted by the words' places in the window and intersected, from the rarest word
on: documents that lack the two rarest words near each other are ruled out by these two lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import ascii_lower, read_table, slot, small_side, word_filter
from ledgerwatch.sources.scratch import store

#: Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same rule byte by byte, with A-Z in lower case.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of text whose word positions are sorted together.
_SORTED_BYTES = 1 << 23


def _words(text: str) -> Column:
    found = F.split(ascii_lower(text), _SEPARATORS)
    return F.filter(F.coalesce(found, F.array().cast("array<string>")), lambda w: w != "")


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items: ``words`` and the sorted ``item_ids`` that contain them.

    An item shorter than a window is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (
        words.filter(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, window))).alias("words"))
        .groupBy("words")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )


def document_key() -> Column:
    """Identifies a document by its id and text, so that repeated ids with other texts stay apart."""
    return F.xxhash64("doc_id", "text")


def positional_index(documents: DataFrame, words: DataFrame) -> DataFrame:
    """For every document and each of ``words`` in it: ``doc_id``, ``key``, ``word`` and its ``positions``.

    A document's number of words is kept as the position of the empty word. A few words that were
    not asked for can be listed too.
    """
    wanted = word_filter(words)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    class Numbers(dict):
        """Numbers the wanted words in order of appearance; all others get -1."""

        names: list

        def __missing__(self, word: bytes) -> int:
            self[word] = number = len(self.names) if wanted[slot(word)] else -1
            if number >= 0:
                self.names.append(word)
            return number

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(batch: pa.RecordBatch) -> pa.RecordBatch:
            numbers, found = Numbers(), []
            numbers.names = [b""]
            for text in batch.column(2):
                split = (text.as_py() or "").encode().translate(_WORD_BYTES).split()
                found.append(np.fromiter(map(numbers.__getitem__, split), np.int32, len(split)))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            word, row = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
            place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = word >= 0
            row = np.concatenate([np.arange(len(found)), row[keep]])
            word = np.concatenate([np.zeros(len(found), np.int32), word[keep]])
            place = np.concatenate([sizes, place[keep]]).astype(np.int32)
            order = np.argsort(row * len(numbers.names) + word, kind="stable")
            row, word, place = row[order], word[order], place[order]
            starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])))
            positions = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)).astype(np.int32)), pa.array(place))
            names = pa.array(numbers.names, pa.binary()).cast(pa.string()).take(pa.array(word[starts]))
            of_row = pa.array(row[starts])
            return pa.record_batch([batch.column(0).take(of_row), batch.column(1).take(of_row), names, positions], ["doc_id", "key", "word", "positions"])

        for batch in batches:
            begin = held = 0
            for end, text in enumerate(batch.column(2), 1):
                held += text.as_buffer().size if text.is_valid else 0
                if held > _SORTED_BYTES or end == batch.num_rows:
                    yield lists(batch.slice(begin, end - begin))
                    begin, held = end, 0

    return documents.select("doc_id", document_key().alias("key"), "text").mapInArrow(index, f"doc_id {id_type}, key bigint, word string, positions array<int>")


def _near(positions: str, others: str, reach: int) -> Column:
    """Those of ``positions`` that have one of ``others`` at most ``reach`` places away."""
    few = F.filter(positions, lambda p: F.exists(others, lambda q: F.abs(q - p) <= reach))
    around = F.flatten(F.transform(others, lambda q: F.sequence(q - reach, q + reach)))
    return F.when(F.size(positions) <= 2 * reach + 1, few).otherwise(F.array_intersect(positions, around))


def find_passages(index: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Exact and near matches of benchmark windows: one row per document and window found.

    ``starts`` lists where the window occurs word for word, ``length`` is its number of words, and
    ``item_ids`` are the items that contain it. Where ``starts`` is empty, all words of the window
    stand within one window length of its rarest word, in some order.
    """
    reach = window - 1
    windows = benchmark_windows(items, window).select(F.xxhash64("words").alias("window"), "words", "item_ids")
    counts = index.groupBy("word").agg(F.sum(F.size("positions")).alias("count"))
    places = windows.select("window", "words", "item_ids", F.posexplode("words").alias("offset", "word"))
    ranked = (
        places.join(counts, "word")  # a window with a word that no document has cannot match
        .groupBy("window", "item_ids", F.size("words").alias("length"))
        .agg(F.array_sort(F.collect_list(F.struct("count", "word", "offset"))).alias("ranked"))
        .filter(F.size("ranked") == F.col("length"))
        .select("window", "item_ids", "length", "ranked", F.col("ranked")[0]["word"].alias("rarest"), F.col("ranked")[F.when(F.col("length") > 1, 1).otherwise(0)]["word"].alias("second"))
    )
    ranked = store(ranked, "windows")
    pairs = ranked.select("rarest", "second").distinct()
    size = pairs.count()
    rare = index.join(small_side(pairs, size), index.word == pairs.rarest).select("key", "rarest", "second", F.col("positions").alias("at"))
    seconds = index.join(small_side(pairs.select(F.col("second").alias("word")).distinct(), size), "word", "left_semi").select("key", F.col("word").alias("second"), "positions")
    close = rare.join(seconds, ["key", "second"]).select("key", "rarest", "second", _near("at", "positions", reach).alias("at")).filter(F.size("at") > 0).distinct()
    close = store(close, "close")
    documents = close.select("key").distinct()
    listed = index.join(small_side(documents, documents.count()), "key", "left_semi").select("key", "word", "positions")
    lists = close.join(ranked, ["rarest", "second"]).select("key", "window", "item_ids", "length", "at", F.col("ranked")[0]["offset"].alias("first"), F.inline("ranked"))
    shifted = lambda positions, by: F.transform(positions, lambda p: p - F.col(by))
    met = lists.join(listed, ["key", "word"]).select(
        "key",
        "window",
        "item_ids",
        "length",
        "offset",
        F.array_intersect(shifted("at", "first"), shifted("positions", "offset")).alias("starts"),
        _near("at", "positions", reach).alias("near"),
    )
    together = lambda name: F.reduce(F.slice(f"{name}s_", 2, F.size(f"{name}s_")), F.col(f"{name}s_")[0], F.array_intersect)
    return (
        met.groupBy("key", "window", "item_ids", "length")
        .agg(F.count_distinct("offset").alias("words"), F.collect_list("starts").alias("startss_"), F.collect_list("near").alias("nears_"))
        .filter(F.col("words") == F.col("length"))
        .select("key", "item_ids", "length", together("starts").alias("starts"), together("near").alias("near"))
        .filter((F.size("starts") > 0) | (F.size("near") > 0))
        .drop("near")
    )


def _indexed(documents: DataFrame, items: DataFrame) -> DataFrame:
    return store(positional_index(documents, items.select(F.explode(_words("text")))), "postings")


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document, how many of its words lie inside benchmark passages, and of which items.

    Returns every row's ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact match),
    ``item_ids`` (sorted as strings), and ``near_item_ids`` (items matched in proximity). A NULL
    text, a text without words and an empty table match nothing. Repeated rows match alike.
    """
    index = _indexed(documents, items)
    exact = F.size("starts") > 0
    inside = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1)))
    found = (
        find_passages(index, items, window)
        .groupBy("key")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(F.when(exact, inside))))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(exact, F.col("item_ids")))))).alias("item_ids"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("near_item_ids"),
        )
    )
    none = F.array().cast("array<string>")
    return index.filter("word = ''").join(found, "key", "left").select(
        "doc_id",
        F.col("positions")[0].cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def without_benchmark_passages(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that hold an exact benchmark passage.

    All columns stay, as do rows with a NULL or empty text. Repeated rows are kept or dropped
    together, and an empty table stays empty.
    """
    hit = find_passages(_indexed(documents, items), items, window).filter(F.size("starts") > 0).select("key").distinct()
    hit = store(hit, "contaminated")
    return documents.join(small_side(hit, hit.count()), document_key() == hit["key"], "left_anti")
