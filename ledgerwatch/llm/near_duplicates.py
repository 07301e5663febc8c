"""Group documents whose sets of word n-grams are similar, without comparing all pairs.

Every shingle of a text flips one bit of a long sketch, so two sketches differ in at most as
many bits as the sets differ in shingles. For a given similarity and size that difference is
bounded by some d. The sketch is cut into more than d blocks; two similar texts then agree in
some whole block. Blocks are compared by equality joins within a band of similar sizes, and
of all blocks each text uses only the first d + 1 in an order that holds for all texts: at most d
differ, so the first one that agrees is among those. Rare blocks come first, then full ones, so
that a passage many texts quote does not bring them together. Candidates are then verified on
their exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table, small_side
from ledgerwatch.operators.components import connected_components
from ledgerwatch.sources.scratch import store

#: One verification task compares groups of up to twice this many shingles.
_PART_SHINGLES = 1 << 21
_POSITION_BITS = 44
#: One document in so many is read to learn which blocks are common, and so many blocks are kept.
#: This only decides the order in which blocks are used, never which texts are compared or linked.
_ORDER_SAMPLE, _COMMON_BLOCKS = 10, 1 << 18

SKETCH_SCHEMA = "doc_id bigint, set_id binary, n_shingles bigint, blocks array<bigint>"
_SKETCH = pa.schema([("doc_id", pa.int64()), ("set_id", pa.binary()), ("n_shingles", pa.int64()), ("blocks", pa.list_(pa.int64()))])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, with A-Z in lower case.

    A text of fewer words is one shingle; without words there is none.
    """
    found = (text or "").encode().lower().split()  # on bytes, both change or split on ASCII only
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(h))
    grams = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - width + 1 + k]
    return np.unique(_mix(grams))


def most_different(size: int, percent: int) -> int:
    """The most shingles in which a set of ``size`` can differ from a similar one."""
    return size * (100 - percent) // percent


@dataclass(frozen=True)
class CommonBlocks:
    """Sorted keys of blocks that many texts have, and how often each was seen."""

    keys: np.ndarray
    counts: np.ndarray

    def times(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


NONE_COMMON = CommonBlocks(np.empty(0, np.int64), np.empty(0, np.int64))


def band_blocks(grams: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size band of a set, the keys of all its sketch blocks and the number of bits in each.

    Band k holds sizes from 2^k up to those still similar to sizes below 2^(k+1), so that
    two similar sets always share a band.
    """
    size = len(grams)
    if most_different(size, percent) <= 1:
        return []
    band = size.bit_length() - 1
    bands = [band] + [band - 1] * (size * percent <= ((1 << band) - 1) * 100)
    position = grams >> np.uint64(64 - _POSITION_BITS)
    if (position[1:] == position[:-1]).any():  # two shingles on one bit flip it back
        position, times = np.unique(position, return_counts=True)
        position = position[times % 2 == 1]
    bits = _mix(position)
    found = []
    for k in bands:
        largest = ((1 << (k + 1)) - 1) * 100 // percent
        count = (most_different(largest, percent) + 1) * 6 // 5 + 1
        block = ((position * np.uint64(count)) >> np.uint64(_POSITION_BITS)).astype(np.int64)
        filled = np.bincount(block, minlength=count)
        content = np.zeros(count, np.uint64)
        if len(block):
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            content[block[starts]] = np.bitwise_xor.reduceat(bits, starts)
        key = _mix(content ^ _mix(np.arange(count, dtype=np.uint64) + np.uint64((k + 1) << 40)))
        found.append((key.view(np.int64), filled))
    return found


def sketch_blocks(grams: np.ndarray, percent: int, common: CommonBlocks = NONE_COMMON) -> np.ndarray:
    """Keys of the sketch blocks by which a set finds its similar sets.

    All sets must be given the same ``common`` blocks. A set that may not differ at all needs no keys:
    equal sets are found by their ``set_id``. Small sets that differ in one shingle only need no
    blocks, which would be too empty to tell them apart: one of the two is the other without that
    shingle, so they meet by the parity of a whole set and of the set without each shingle.
    """
    size = len(grams)
    allowed = most_different(size, percent)
    small = np.empty(0, np.int64)
    if most_different(size - 1, percent) <= 1 <= allowed:
        bits = _mix(grams)
        whole = np.bitwise_xor.reduce(bits)
        small = _mix(np.append(whole, whole ^ bits)).view(np.int64)
    chosen = [key[np.lexsort((key, -filled, common.times(key)))[: allowed + 1]] for key, filled in band_blocks(grams, percent)]
    return np.concatenate([small, *chosen])


def common_blocks(documents: DataFrame, words: int, percent: int) -> CommonBlocks:
    """Blocks that occur more than once in a part of the documents, chosen by hash."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                for keys, _ in band_blocks(shingles(text.as_py(), words), percent):
                    yield pa.record_batch([pa.array(keys)], ["block"])

    part = documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(_ORDER_SAMPLE)) == 0).select("text")
    counts = part.mapInArrow(blocks, "block bigint").groupBy("block").count().filter("count > 1")
    found = counts.orderBy(F.desc("count"), "block").limit(_COMMON_BLOCKS).toArrow()
    keys, times = (found[c].to_numpy() for c in ("block", "count"))
    order = np.argsort(keys)
    return CommonBlocks(keys[order], times[order])


def sketch_documents(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingle count, set digest and block keys of every document."""
    common = common_blocks(documents, words, percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(t.as_py(), words) for t in part.column(1)]
                blocks = [sketch_blocks(s, percent, common) for s in sets]
                ends = np.cumsum([0, *map(len, blocks)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(blocks)))
                ids = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
                yield pa.record_batch([part.column(0), ids, pa.array(list(map(len, sets)), pa.int64()), lists], schema=_SKETCH)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH_SCHEMA)


def _parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """Sketches of about four bits per shingle as rows of 64-bit words."""
    words = max(1, -(-max(map(len, sets)) // 16))
    out = np.empty((len(sets), words), np.uint64)
    for row, s in zip(out, sets):
        flips = np.bincount((s % np.uint64(words * 64)).astype(np.int64), minlength=words * 64) & 1
        row[:] = np.packbits(flips.astype(np.uint8)).view(np.uint64)
    return out


def spanning_links(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, just enough of them to connect all that belong together.

    Each set is compared only with the sets not reached yet. Sketches rule out most of
    them; what remains is decided on the exact intersection.
    """
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(members, np.cumsum([len(s) for s in sets])[:-1])
    sizes, bits = np.array([len(s) for s in sets]), _parity_bits(sets)
    mark = np.zeros(max(map(lambda m: int(m.max()), members)) + 1, bool)
    links, left, queue = [], np.arange(len(sets)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        x = queue.pop()
        both = sizes[left] + sizes[x]
        apart = np.bitwise_count(bits[left] ^ bits[x]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart * (100 + percent) <= both * (100 - percent))
        mark[members[x]] = True
        shared = np.array([np.count_nonzero(mark[members[y]]) for y in left[near]], np.int64)
        mark[members[x]] = False
        linked = near[100 * shared >= percent * (both[near] - shared)]
        links += [(nodes[x], nodes[y]) for y in left[linked]]
        queue += left[linked].tolist()
        left = np.delete(left, linked)
    return links


def _verified_links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Spanning links within each candidate group of ``members`` (node, group, n_shingles).

    A group too large for one task is dealt into parts by a hash, and every pair of parts
    is compared by a task of its own.
    """
    parts = F.ceil(F.sum("n_shingles") / _PART_SHINGLES).cast("int")
    sizes = members.groupBy("group").agg(parts.alias("parts"))
    mine, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        members.join(sizes, "group")
        .select("node", "group", mine.alias("mine"), other.alias("other"))
        .select("node", F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other")).alias("unit"))
    )
    dealt = store(dealt, "candidates")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(small_side(dealt, dealt.count()), "node").select("unit", "node", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), words).tobytes() for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["unit", "node", "grams"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(unit: list[tuple[int, bytes]]) -> pa.RecordBatch:
            found = spanning_links([n for n, _ in unit], [np.frombuffer(g, np.uint64) for _, g in unit], percent)
            return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], schema=_LINK)

        current, unit = None, []
        for batch in batches:
            for key, node, grams in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current and unit:
                    yield links(unit)
                    unit = []
                current = key
                unit.append((node, grams))
        if unit:
            yield links(unit)

    grouped = texts.mapInArrow(sets, "unit bigint, node bigint, grams binary").repartition("unit").sortWithinPartitions("unit")
    return grouped.mapInArrow(verify, "a bigint, b bigint")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document, its number of distinct shingles and the group of documents it belongs to.

    Two documents are linked when at least ``percent`` % of the union of their shingle sets
    is shared. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links lead to. A text without words (NULL, empty or blank) is linked with nothing.
    Rows with the same doc_id count as one document; rows without one are in no group.
    """
    sketches = store(sketch_documents(documents, words, percent), "sketches")
    sets = store(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles")), "sets")
    first = small_side(sets.select(F.col("node").alias("doc_id"), "set_id"), sets.count())
    keys = sketches.filter(F.size("blocks") > 0).join(first, ["doc_id", "set_id"], "left_semi").select(F.explode("blocks").alias("block"), F.col("doc_id").alias("a"))
    smallest = F.min("a").over(Window.partitionBy("block"))
    candidates = connected_components(keys.withColumn("b", smallest))
    members = candidates.withColumnRenamed("component", "group").join(sets.select("node", "n_shingles"), "node")
    groups = connected_components(_verified_links(documents, members, words, percent))
    labelled = sets.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (
        sketches.select("doc_id", "set_id", "n_shingles")
        .join(labelled, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def document_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: sets of 4-word shingles, 85 % in common."""
    return similar_groups(read_table(spark, folder, "documents"), words=4, percent=85)


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the smallest id.

    Rows without a doc_id or without words stay. Rows with the same doc_id are documents of
    their own if their texts differ; of those that also have the same text one stays.
    """
    if not documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return _without_near_duplicate_texts(documents, words, percent)
    groups = store(similar_groups(documents, words, percent), "groups")
    spare = groups.filter("doc_id <> component_id").select("doc_id")
    return documents.join(small_side(spare, spare.count()), "doc_id", "left_anti").select(*documents.columns)


def _without_near_duplicate_texts(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The same for documents whose ids repeat: each pair of doc_id and text is a document."""
    rows = documents.select(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("key"), F.struct("*").alias("row"))
    texts = rows.filter("key is not null").dropDuplicates(["key"])
    groups = similar_groups(texts.select(F.col("key").alias("doc_id"), "row.text"), words, percent).select(F.col("doc_id").alias("key"), "component_id")
    named = groups.join(texts.select("key", "row.doc_id"), "key")
    first = store(named.groupBy("component_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("key")).select("key"), "groups")
    return texts.join(first, "key", "left_semi").unionByName(rows.filter("key is null")).select("row.*")
