import gzip
import glob

from pyspark.sql import functions as F

from quayside.llm.warc_archive import MAGIC, digest, read_archives, write_archives

SCHEMA = "page_id long, url string, html string"


def _expected(pages):
    smallest = {}
    for page, _, html in pages:
        if page is not None:
            smallest[html or ""] = min(page, smallest.get(html or "", page))
    out = []
    for page, _, html in pages:
        first, payload = smallest.get(html or ""), (html or "").encode()
        kind = "response" if first is None or first == page else "revisit"
        out.append((str(page) if page is not None else None, len(payload), digest(payload), kind, None if kind == "response" else str(first)))
    return sorted(out, key=str)


def test_round_trip_with_records_inside_payloads(spark, scratch):
    inner = MAGIC.decode() + "WARC-Type: response\r\nPage-ID: 99\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: fake", "<p>one</p>"),
        (2, None, inner), (3, "http://b.example", "before " + inner * 3 + "after"), (4, "", None), (5, "u", ""),
        (6, "u", MAGIC.decode()), (7, "u", "x" * 300_000 + MAGIC.decode() + "é\r\n\r\n"), (9, "u", "<p>one</p>"),
        (8, "u", inner), (1, "u", "<p>one</p>"), (None, "u", "<p>one</p>"), (None, "u", "only without id"), (10, "u", "\r\n\r\n" + inner),
    ]
    for parts in (1, 4):
        path = f"{scratch}/archives-{parts}"
        write_archives(spark.createDataFrame(pages, SCHEMA).repartition(parts).withColumn("sha", F.lit(1)), path, "2024-01-01T00:00:00Z")
        assert sorted((tuple(r) for r in read_archives(spark, path).collect()), key=str) == _expected(pages)
    files = [gzip.open(f).read() for f in glob.glob(f"{path}/*.gz")]
    assert all(f.startswith(MAGIC) and f.endswith(b"\r\n\r\n") for f in files if f)


def test_every_record_is_read_once_from_an_archive_in_many_pieces(spark, scratch):
    inner = MAGIC.decode() + "WARC-Type: response\r\nPage-ID: 99\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    odd = MAGIC.decode() + "WARC-Type: revisit\r\nPayload-Length: x\r\nContent-Length: " + "9" * 40 + "\r\n\r\n"
    pages = [(i, "u", f"page {i} " + (inner * (i % 40) if i % 3 == 0 else odd if i % 7 == 0 else "x" * (i * 13 % 900))) for i in range(400)]
    pages.append((400, "u", inner * 300))  # longer than several pieces
    write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), f"{scratch}/plain", "2024-01-01T00:00:00Z", compression="none")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (7_001, 20_000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            assert spark.read.text(f"{scratch}/plain").rdd.getNumPartitions() > 10
            assert sorted((tuple(r) for r in read_archives(spark, f"{scratch}/plain").collect()), key=str) == _expected(pages)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none", "2024-01-01T00:00:00Z")
    assert read_archives(spark, f"{scratch}/none").count() == 0
