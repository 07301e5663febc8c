"""Find phrases whose words occur together far more often than their parts would by chance.

Every word position of every piece of text is a suffix, of which the first few words count. The
suffixes are routed by their leading words, so that all that begin alike meet in one task. There
a multikey three-way quicksort splits pointers to them by one word after the other: the suffixes
that are equal in their first words form one partition, whose size is the number of times the
phrase occurs. Partitions below the least count are abandoned, with everything inside them.
Pairs of words are counted first, so that suffixes end where a pair is too rare. For that, pairs are
told apart by short hashes only, which take far less room than their words.

A few words are so common that all their suffixes would burden one task. Such suffixes are
routed by more leading words, up to the first less common one; the counts of phrases that
consist of common words only are then added up over all tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import FILTER_BITS, read_table, slot, slot_filter, word_filter
from ledgerwatch.sources.scratch import store

#: Punctuation and line ends close a piece; a tab separates words like a space.
_PIECES = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")
#: A word with this share of all words counts as common. There can be at most a thousand such words.
_COMMON_SHARE = 0.001
#: Words read, and suffixes sorted, at once.
_READ, _SORTED = 1 << 20, 1 << 19
#: Word pairs are counted by hash, in parts of so many hashes. There is one hash for so many words of text.
_PART_HASHES, _WORDS_A_HASH = 1 << 16, 4
#: Parts into which the phrases of a language are dealt to find the best of each.
_PARTS = 64


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of each piece of a text, with A-Z in lower case."""
    return map(bytes.split, (text or "").encode().lower().translate(_PIECES).split(b"\n"))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its number of occurrences ``f``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "word", "f"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[lang].update((text.as_py() or "").encode().lower().translate(_PIECES).split())
            if sum(map(len, found.values())) > 200_000:
                yield from rows()
                found.clear()
        yield from rows()

    return texts.mapInArrow(count, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _key(lang: str, word: bytes) -> bytes:
    return lang.encode() + b"\n" + word


def _hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(_key(lang, word), seed=1)


def _pair_hashes(first: np.ndarray, second: np.ndarray, different: int) -> np.ndarray:
    """Hashes of word pairs below ``different``, a power of two, from the hashes of their words."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)) % np.uint64(different)


class _Numbers(dict):
    """Numbers the words of one language; words that cannot be frequent get -1."""

    def __init__(self, lang: str, frequent: np.ndarray, names: list, langs: list):
        self.lang, self.frequent, self.names, self.langs = lang, frequent, names, langs

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names) if self.frequent[slot(_key(self.lang, word))] else -1
        if number >= 0:
            self.names.append(word)
            self.langs.append(self.lang)
        return number


def _numbered(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[list[int], list[bytes], list[str]]]:
    """The texts as numbers of their words, -1 between pieces, and the words and languages that have these numbers."""
    read, names, langs, numbers = [], [], [], {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in numbers:
                numbers[lang] = _Numbers(lang, frequent, names, langs)
            number = numbers[lang].__getitem__
            for piece in pieces(text.as_py()):
                read.extend(map(number, piece))
                read.append(-1)
            if len(read) > _READ:
                yield read, names, langs
                read, names, langs, numbers = [], [], [], {}
    if names:
        yield read, names, langs


def _hashes(names: list[bytes], langs: list[str]) -> np.ndarray:
    return np.fromiter(map(_hash, langs, names), np.uint64, len(names))


def _frequent_pairs(texts: DataFrame, frequent: np.ndarray, n_words: int, least: int) -> np.ndarray:
    """A filter by ``_pair_hashes`` that has every pair of words that occurs ``least`` times, and few others.

    Pairs with the same hash count as one. There are more hashes the more text there is.
    """
    parts = 1 << min(16, max(FILTER_BITS // _PART_HASHES, n_words // (_PART_HASHES * _WORDS_A_HASH)).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read, names, langs in _numbered(batches, frequent):
            words, hashes = np.array([*read, -1], np.int32), _hashes(names, langs)
            at = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
            found, times = np.unique(_pair_hashes(hashes[words[at]], hashes[words[at + 1]], parts * _PART_HASHES), return_counts=True)
            part, start = np.unique(found // np.uint64(_PART_HASHES), return_index=True)
            places, times = (found % np.uint64(_PART_HASHES)).astype(np.uint16), times.astype(np.uint32)
            ends = [*start[1:].tolist(), len(found)]
            columns = [pa.array([x[i:j].tobytes() for i, j in zip(start.tolist(), ends)], pa.binary()) for x in (places, times)]
            yield pa.record_batch([pa.array(part.astype(np.int32)), *columns], ["part", "places", "times"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_PART_HASHES, np.int64)
        for places, times in zip(table.column("places"), table.column("times")):
            total[np.frombuffer(places.as_py(), np.uint16)] += np.frombuffer(times.as_py(), np.uint32)
        found = np.flatnonzero(total >= least) + table.column("part")[0].as_py() * _PART_HASHES
        return pa.table({"slot": pa.array(found % FILTER_BITS, pa.int32())})

    return slot_filter(texts.mapInArrow(count, "part int, places binary, times binary").groupBy("part").applyInArrow(add, "slot int"))


def _suffixes(texts: DataFrame, frequent: np.ndarray, common: set[tuple[str, bytes]], depth: int, pairs: np.ndarray) -> DataFrame:
    """Distinct suffixes of two to ``depth`` words, ended before the first word or pair that is surely infrequent.

    Suffixes that begin alike share a row: ``lang``, ``suffixes`` (their words, joined by spaces),
    ``n`` (how many positions have each), ``route`` (a hash of their leading words) and ``lead`` (how
    many of those are common).
    """

    def distinct(read: list[int], names: list[bytes], langs: list[str]) -> Iterator[pa.RecordBatch]:
        words, hashes = np.array(read + [-1] * depth, np.int32), _hashes(names, langs)
        follows = (words[:-1] >= 0) & (words[1:] >= 0)  # the next word continues a phrase
        at = np.flatnonzero(follows)
        follows[at] = pairs[_pair_hashes(hashes[words[at]], hashes[words[at + 1]], FILTER_BITS)]
        start = np.flatnonzero(follows[: len(read)])
        keys = np.stack([words[start + k] for k in range(depth)])
        for k in range(1, depth):
            keys[k][(keys[k - 1] < 0) | ~follows[start + k - 1]] = -1
        keys = keys[:, np.lexsort(keys[::-1])]
        first = np.flatnonzero(np.append(keys.shape[1] > 0, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        times, keys = np.diff(np.append(first, keys.shape[1])), keys[:, first]
        is_common = np.array([*(key in common for key in zip(langs, names)), False])
        lead = np.cumprod(is_common[keys], axis=0).sum(axis=0)
        route = np.zeros(keys.shape[1], np.uint64)
        for k in range(depth):
            inside = (keys[k] >= 0) & (k <= lead)
            route[inside] = (route[inside] ^ hashes[keys[k][inside]]) * np.uint64(0x9E3779B97F4A7C15)
        name, language = pa.array(names, pa.binary()).cast(pa.string()), pa.array(langs, pa.string())
        starts = np.flatnonzero(np.append(len(route) > 0, route[1:] != route[:-1]))
        for i in range(0, len(starts), 5_000):
            rows = starts[i : i + 5_000]
            end = starts[i + 5_000] if i + 5_000 < len(starts) else len(route)
            columns = [name.take(pa.array(np.where(k < 0, 0, k), mask=k < 0)) for k in keys[:, rows[0] : end]]
            suffix = pc.binary_join_element_wise(*columns, " ", null_handling="skip")
            ends = pa.array(np.append(rows, end) - rows[0], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, x) for x in (suffix, pa.array(times[rows[0] : end], pa.int64()))]
            yield pa.record_batch(
                [language.take(pa.array(keys[0][rows])), *lists, pa.array(route[rows].view(np.int64)), pa.array(lead[rows], pa.int32())],
                ["lang", "suffixes", "n", "route", "lead"],
            )

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbered in _numbered(batches, frequent):
            yield from distinct(*numbered)

    return texts.mapInArrow(suffixes, "lang string, suffixes array<string>, n array<bigint>, route bigint, lead int")


def equal_partitions(keys: np.ndarray, weight: np.ndarray, lead: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to the columns of ``keys``; yields (pointer, depth, size).

    Row d of ``keys`` holds the d-th key of each suffix, -1 after its end. The first row is the
    language. A partition of pointers that are equal in their first keys is reported once, with
    its total ``weight``. Partitions below ``least`` are abandoned, unless they consist of the
    first ``lead`` words, whose suffixes may be spread over several tasks.
    """
    waiting = [(np.arange(keys.shape[1]), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if weight[pointers].sum() < least:
            pointers = pointers[lead[pointers] >= depth]
            if not len(pointers):
                continue
        key = keys[depth][pointers]
        pivot = key[len(key) // 2]
        below, above = key < pivot, key > pivot
        equal = pointers[~(below | above)]
        waiting += [(side, depth) for side in (pointers[below], pointers[above]) if len(side)]
        if pivot < 0:
            continue
        size = int(weight[equal].sum())
        if size >= least or lead[equal[0]] >= depth:
            if depth > 1:
                yield int(equal[0]), depth, size
            if depth + 1 < len(keys):
                waiting.append((equal, depth + 1))


def _phrase_counts(suffixes: DataFrame, least: int, depth: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``f`` of all phrases of two or more words that occur ``least`` times."""

    def sort(table: pa.Table, split: int | None) -> Iterator[pa.RecordBatch]:
        words = pc.split_pattern(table.column("suffix"), " ").combine_chunks()
        size = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        keys = np.full((depth + 1, len(size)), -1, np.int32)
        keys[0] = table.column("lang").combine_chunks().dictionary_encode().indices.to_numpy()
        ends = np.cumsum(size)
        column = np.repeat(np.arange(len(size)), size)
        keys[np.arange(len(column)) - np.repeat(ends - size, size) + 1, column] = coded.indices.to_numpy()
        lead = np.where(table.column("route").to_numpy() == split, depth, table.column("lead").to_numpy()) if split is not None else table.column("lead").to_numpy()
        found = list(equal_partitions(keys, table.column("n").to_numpy(), lead, least))
        if found:
            at, length, count = zip(*found)
            names = coded.dictionary.to_pylist()
            phrases = [" ".join(names[k] for k in keys[1 : d + 1, i]) for i, d in zip(at, length)]
            yield pa.record_batch([table.column("lang").take(pa.array(at)).combine_chunks(), pa.array(phrases, pa.string()), pa.array(count, pa.int64())], ["lang", "phrase", "f"])

    def sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, split = [], 0, None
        for batch in batches:
            row = pc.list_parent_indices(batch.column("suffixes"))
            each = [batch.column("suffixes").flatten(), batch.column("n").flatten(), *(batch.column(c).take(row) for c in ("lang", "route", "lead"))]
            held.append(pa.record_batch(each, ["suffix", "n", "lang", "route", "lead"]))
            rows += len(row)
            if rows >= _SORTED:
                table = pa.Table.from_batches(held)
                route = table.column("route").to_numpy()
                whole = int(np.searchsorted(route, route[-1]))  # the last route may go on
                if not whole:  # it fills the memory alone: count it in parts, which are added up later
                    whole, split = rows, int(route[-1])
                yield from sort(table.slice(0, whole), split)
                held = table.slice(whole).to_batches()
                rows -= whole
        if held:
            yield from sort(pa.Table.from_batches(held), split)

    routed = suffixes.repartition("route").sortWithinPartitions("route")
    partial = routed.mapInArrow(sorted_parts, "lang string, phrase string, f bigint")
    return partial.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than expected.

    A phrase has 2 to ``longest`` words within one piece of text and occurs ``least`` times or
    more, overlaps included. Cut into two parts that occur l and r times among the n words of its
    language, its score is 1000 times its count a, times n / (l r), rounded down; the cut with
    the lowest score counts. A phrase that never occurs outside a longer one is left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Texts without a
    language form a language of their own, ``und``; NULL and empty texts have no words.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").filter("text is not null")
    words = store(_word_counts(texts), "words")
    totals = store(words.groupBy("lang").agg(F.sum("f").alias("n")), "totals")
    frequent = words.filter(F.col("f") >= least)
    every = totals.agg(F.sum("n")).first()[0] or 0
    common = {(r["lang"], r["word"].encode()) for r in frequent.filter(F.col("f") >= max(every * _COMMON_SHARE, 1)).collect()}
    known = word_filter(frequent.select(F.concat("lang", F.lit("\n"), "word")))
    pairs = _frequent_pairs(texts, known, every, least)
    phrases = store(_phrase_counts(_suffixes(texts, known, common, longest, pairs), least, longest), "phrases")

    parts = phrases.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    size, k = F.size("w"), F.col("k")
    cuts = parts.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        size.alias("size"),
        F.array_join(F.slice("w", F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice("w", k + 1, size - k), " ").alias("rest"),
    )
    counts = phrases.unionByName(frequent.withColumnRenamed("word", "phrase"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = store(cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]), "cuts")
    # a phrase that a longer one contains every time is also its beginning or end, or that of one in between
    longer = F.explode(F.array(F.when((k == 1) & (F.col("r") == F.col("a")), F.col("rest")), F.when((k == F.col("size") - 1) & (F.col("l") == F.col("a")), F.col("first"))))
    inside = cuts.filter("size > 2").select("lang", longer.alias("phrase")).filter("phrase is not null").distinct()
    exact = "1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(exact))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).join(inside, ["lang", "phrase"], "left_anti")
    found = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    leading = found.withColumn("rank", in_part).filter(F.col("rank") <= top).withColumn("rank", rank).filter(F.col("rank") <= top)
    return leading.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
