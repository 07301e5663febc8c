"""Format conversations with a chat template and mark what a model is trained on.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Control strings inside a role or text get a backslash after the ``<``, which is taken out
again on reading, so no text can open or close a turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Segments at least this long are copied one by one instead of through scatter indices.
_LONG_SEGMENT = 1 << 14
_CONSTANTS = (b"<|im_start|>", b"\n", b"<|im_end|>\n")

FORMATTED_SCHEMA = "conv_id bigint, n_turns bigint, formatted string, loss_spans array<struct<start:int,length:int>>"
_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))]
)


def escape(text: Column) -> Column:
    """``text`` with a further backslash in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy segments of ``pool`` one after the other; returns the bytes and each segment's offset."""
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(offsets[-1], np.uint8)
    short = lengths < _LONG_SEGMENT
    sizes = lengths[short]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(offsets[:-1][short], sizes) + within] = pool[np.repeat(starts[short], sizes) + within]
    for k in np.flatnonzero(~short):
        out[offsets[k] : offsets[k + 1]] = pool[starts[k] : starts[k] + lengths[k]]
    return out, offsets


def _column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value starts and how long it is."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), at[:-1], np.diff(at)


def assemble(conv: np.ndarray, role: pa.Array, text: pa.Array, trained: np.ndarray) -> pa.RecordBatch:
    """Conversations from turns in order: ``conv`` numbers them, ``trained`` marks loss turns."""
    constants = np.frombuffer(b"".join(_CONSTANTS), np.uint8)
    const_len = np.array([len(c) for c in _CONSTANTS])
    const_at = np.cumsum(const_len) - const_len
    role_data, role_at, role_len = _column_bytes(role)
    text_data, text_at, text_len = _column_bytes(text)
    n = len(conv)
    starts, lengths = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for k, column in ((0, 0), (1, 2), (2, 4)):  # the constants stand before, between and after
        starts[:, column], lengths[:, column] = const_at[k], const_len[k]
    starts[:, 1], lengths[:, 1] = role_at + len(constants), role_len
    starts[:, 3], lengths[:, 3] = text_at + len(constants) + len(role_data), text_len
    data, offsets = _gather(np.concatenate((constants, role_data, text_data)), starts.ravel(), lengths.ravel())
    first = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
    bounds = np.append(offsets[first * 5], offsets[-1])
    if bounds[-1] >= 1 << 31:
        raise ValueError("the turns of one batch exceed 2 GB")
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    text_start = offsets[np.arange(n) * 5 + 3] - np.repeat(bounds[:-1], np.diff(np.append(first, n)))
    spans = pa.StructArray.from_arrays([pa.array(text_start[trained], pa.int32()), pa.array(text_len[trained], pa.int32())], ["start", "length"])
    span_at = np.append(0, np.cumsum(trained))[np.append(first, n)]
    turns = np.diff(np.append(first, n))
    return pa.record_batch([pa.nulls(len(first), pa.int64()), pa.array(turns, pa.int64()), formatted, pa.ListArray.from_arrays(pa.array(span_at, pa.int32()), spans)], schema=_FORMATTED)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: the formatted text and the byte spans the loss covers.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``; ties and
    repeated rows are all kept, ordered by role and text. A NULL role or text is empty. Rows
    with a NULL ``conv_id`` form one conversation. The spans cover the texts of
    ``trained_role`` in their escaped form. A conversation must fit one task.
    """
    role = F.coalesce("role", F.lit(""))
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", escape(F.regexp_replace(F.regexp_replace(role, r"\\", r"\\\\"), "\n", r"\\n")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"), (role == trained_role).alias("trained"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # turns of a conversation that the next batch may continue

        def finish() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids = table["conv_id"].combine_chunks()
            number = np.cumsum(_borders(ids))
            out = assemble(number, table["role"].combine_chunks(), table["text"].combine_chunks(), table["trained"].combine_chunks().to_numpy(zero_copy_only=False))
            return out.set_column(0, _FORMATTED.field(0), ids.take(pa.array(np.flatnonzero(_borders(ids)))))

        for batch in batches:
            if not batch.num_rows:
                continue
            last = int(np.flatnonzero(_borders(batch["conv_id"]))[-1])
            same = waiting and waiting[-1]["conv_id"][-1] == batch["conv_id"][0]
            if last or not same:
                if last:
                    waiting.append(batch.slice(0, last))
                if waiting:
                    yield finish()
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield finish()

    return ordered.mapInArrow(run, FORMATTED_SCHEMA)


def _borders(ids: pa.Array) -> np.ndarray:
    """True where a new conversation starts in sorted ids."""
    values = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    nulls = ids.is_null().to_numpy(zero_copy_only=False)
    new = np.ones(len(ids), bool)
    new[1:] = (values[1:] != values[:-1]) | (nulls[1:] != nulls[:-1])
    return new


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substr(block, F.char_length(role) + 2)
        plain = F.substr(role, F.lit(len("<|im_start|>") + 1))
        plain = F.regexp_replace(F.regexp_replace(unescape(plain), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(plain.alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """What the loss covers, in order and as it was before escaping."""
    data = F.encode(formatted, "UTF-8")
    parts = F.transform(spans, lambda s: unescape(F.decode(F.substring(data, s.start + 1, s.length), "UTF-8")))
    return F.array_join(parts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output and digest what they hold."""
    done = format_conversations(turns)
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = loss_text(F.col("formatted"), F.col("loss_spans"))
    return done.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
