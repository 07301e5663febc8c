"""Pack tokenized documents into training sequences of a fixed capacity.

Harmonic packing: every piece belongs to a class ``capacity / j`` and a sequence of that
class takes exactly ``j`` pieces. No search for a fitting sequence is needed, so each task
packs its own documents and nothing is shuffled. Documents may be cut, so a document is cut
into as few pieces as possible whose lengths are class sizes, and full sequences have next
to no padding.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table

#: How the vocabulary's text is split before merging, and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, padded_length bigint"


@functools.cache
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_SPECIAL)


@functools.cache
def cuts(capacity: int) -> list[tuple[int, ...]]:
    """For every length up to ``capacity``, the fewest class sizes that add up to it.

    A class ``j`` has pieces of ``capacity // j`` tokens. Only classes whose full sequences
    leave less than 1 % empty are used.
    """
    sizes = sorted({size for j in range(1, capacity + 1) if capacity - j * (size := capacity // j) <= capacity // 128} | {1}, reverse=True)
    best: list[tuple[int, ...]] = [()]
    for length in range(1, capacity + 1):
        best.append(min(((size, *best[length - size]) for size in sizes if size <= length), key=len))
    return best


class _Packer:
    """Open sequences of one task; holds at most one unfinished sequence per class."""

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_id = capacity, task << 33
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []
        self.held = 0

    def _emit(self, pieces: list[tuple]) -> None:
        offset, total = 0, sum(len(ids) for _, _, ids, _ in pieces)
        padded = total if total & (total - 1) == 0 else self.capacity
        for doc, start, ids, n in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), n, self.next_id, offset, padded))
            offset += len(ids)
            self.held += ids.nbytes
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc, start, ids[start : start + self.capacity], len(ids))])
        start = whole
        for size in cuts(self.capacity)[len(ids) - whole]:
            pieces = self.open.setdefault(size, [])
            pieces.append((doc, start, ids[start : start + size].copy(), len(ids)))
            start += size
            if len(pieces) == self.capacity // size:
                self._emit(self.open.pop(size))

    def close(self) -> None:
        """Chain the pieces of all unfinished sequences, cut at the capacity."""
        chain: list[tuple] = []
        room = self.capacity
        for doc, start, ids, n in (piece for size in sorted(self.open, reverse=True) for piece in self.open[size]):
            while len(ids):
                chain.append((doc, start, ids[:room], n))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    self._emit(chain)
                    chain, room = [], self.capacity
        if chain:
            self._emit(chain)

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows)
        out = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.rows, self.held = [], 0
        return out


_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset", "padded_length")]
)


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Every document is its token ids and then ``end_id``; a NULL or empty text is just that
    last id. ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers. The
    last sequence of a task can be short; it is padded to ``padded_length``, which is
    ``capacity`` unless the sequence is a power of two long. Rows with equal or NULL
    ``doc_id`` are documents of their own; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        packer = _Packer(capacity, TaskContext.get().partitionId())
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                packer.add(doc, np.append(ids.astype("<u4"), np.uint32(end_id)))
                if packer.held > 4_000_000:
                    yield packer.batch(_ARROW)
        packer.close()
        if packer.rows:
            yield packer.batch(_ARROW)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks_path or default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length")
