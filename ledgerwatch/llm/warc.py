"""Write web pages to WARC archives and read chosen records back by byte range.

Writing first produces an index: one row per record with its archive, offset, length, URL
and payload digest. Readers select records in the index and fetch only their byte ranges.
Neighbouring ranges are read in one request.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table, small_side
from ledgerwatch.sources.scratch import scratch_path, store

#: Payloads shorter than this are stored again rather than referred to.
_SMALLEST_SHARED = 100
#: One archive file ends when it reaches this size.
_ARCHIVE_BYTES = 1 << 30
#: One task reads about this much of the archives.
_TASK_BYTES = 1 << 25
#: Ranges closer than this are read together, up to the size of one request.
_GAP, _REQUEST = 1 << 16, 1 << 23

INDEX_SCHEMA = "page_id bigint, archive string, offset bigint, length bigint, url string, digest string, record_type string"
RECORD_SCHEMA = "page_id bigint, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"
_INDEX = pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string())])
_RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def _header_value(value: str) -> str:
    """A URL on one header line: blanks and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_of(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, written: str) -> bytes:
    """One record; ``first`` is the page with the equal payload that a revisit refers to."""
    kind = "response" if first is None else "revisit"
    body = b"" if first is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_record_id(page)}",
        f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(body)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if first is not None:
        lines += [f"WARC-Refers-To: {_record_id(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """A record as a row of ``RECORD_SCHEMA``. A revisit has an empty payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind = fields["WARC-Type"]
    if kind == "response" and len(payload) != size:
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
    return (
        _page_of(fields["WARC-Record-ID"]),
        kind,
        payload,
        size,
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        _page_of(fields.get("WARC-Refers-To")),
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all ``pages`` (page_id, url, html) under ``folder`` and return the stored index.

    Among pages with equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is written whole and the others refer to it. A NULL html is an empty
    payload, a NULL url gives no URL header, and repeated rows are records of their own.
    ``folder`` must be one that all executors reach. A task that runs again writes new
    files; the index names only the files of the attempt that counted.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = store(
        pages.select("page_id", F.octet_length("html").alias("size"), F.sha2(payload, 256).alias("digest"))
        .filter(F.col("size") >= _SMALLEST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").cast("long").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first"),
        "shared-payloads",
    )
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= _ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                first = row["first"] if row["first"] != row["page_id"] else None
                record = gzip.compress(_record(row["page_id"], row["url"], row["payload"], row["digest"], first, written), 5, mtime=0)
                out.write(record)
                index.append((row["page_id"], name, at, len(record), row["url"], row["digest"], "response" if first is None else "revisit"))
                at += len(record)
            if index:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*index), _INDEX)], schema=_INDEX)
        if out is not None:
            out.close()

    return store(rows.join(small_side(shared, shared.count()), "digest", "left").mapInArrow(write, INDEX_SCHEMA), "warc-index")


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by archive and offset, that one request can read."""
    run: list[dict] = []
    for row in rows:
        if run and (
            row["archive"] != run[0]["archive"]
            or row["offset"] - (run[-1]["offset"] + run[-1]["length"]) > _GAP
            or row["offset"] + row["length"] - run[0]["offset"] > _REQUEST
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of an index point to, in ``RECORD_SCHEMA``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for run in _ranges(row for batch in batches for row in batch.to_pylist()):
            start = run[0]["offset"]
            with files.open_input_file(f"{root}/{run[0]['archive']}") as archive:
                data = archive.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            members = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in run)
            records = [parse_record(gzip.decompress(m)) for m in members]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*records), _RECORD)], schema=_RECORD)

    places = selected.select("archive", "offset", "length")
    total = places.agg(F.sum("length")).first()[0] or 0
    return places.repartitionByRange(total // _TASK_BYTES + 1, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA)


def archive_uri(spark: SparkSession) -> str:
    """A new archive folder in the shared folder, as a URI that executors can open."""
    path = scratch_path(spark, "warc")
    return path if "://" in path else "file://" + path.removeprefix("file:")


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read every record back and report what it holds."""
    target = archive_uri(spark)
    records = read_records(write_archives(read_table(spark, folder, "pages"), target), target)
    whole = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
