import gzip
import hashlib
import os

from pyspark.sql import functions as F

from ledgerwatch.llm.warc import archive_uri, read_records, write_archives
from tests.llm import odd

LONG = "é" * 60  # 120 bytes, enough to be shared


def test_round_trip_with_revisits(spark):
    pages = spark.createDataFrame(
        [(5, "http://a/\r\nX: 1", LONG), (2, "http://b/", LONG), (9, None, LONG), (3, "http://c/", "short"), (4, "http://d/", "short"), (6, "http://e/", None), (7, "http://f/", ""), (8, "http://g/", "WARC/1.1\r\n\r\n\r\n\r\nContent-Length: 3"), (8, "http://g/", "again"), (None, None, LONG)],
        "page_id long, url string, html string",
    ).withColumn("digest", F.lit("clashing name"))
    target = archive_uri(spark)
    index = write_archives(pages.repartition(3), target)
    assert index.filter("url is null").count() == 2
    records = read_records(index, target).collect()
    assert len(records) == 10
    by_page = {(r["page_id"], r["payload_digest"]): r for r in records}
    for page_id, _, html, _ in pages.collect():
        data = (html or "").encode()
        r = by_page[page_id, hashlib.sha256(data).hexdigest()]
        assert r["payload_bytes"] == len(data)
        if html == LONG and page_id != 2:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("revisit", 2, b"")
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)


def test_selected_records_only(spark):
    pages, target = odd.sample(spark, "pages"), archive_uri(spark)
    index = write_archives(pages, target)
    some = index.filter("page_id % 7 = 0")
    assert sorted(r["page_id"] for r in read_records(some, target).collect()) == sorted(r["page_id"] for r in some.collect())
    archive = os.path.join(target.removeprefix("file://"), index.first()["archive"])
    with gzip.open(archive) as whole:  # readable as one stream too
        assert whole.read().count(b"WARC/1.1\r\nWARC-Type: ") == index.filter(F.col("archive") == os.path.basename(archive)).count()


def test_no_pages(spark):
    target = archive_uri(spark)
    assert read_records(write_archives(odd.sample(spark, "pages").limit(0), target), target).count() == 0
