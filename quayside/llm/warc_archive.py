"""WARC archives of web pages: writing them, and reading them with verified record boundaries.

**Writing.** One record per page. Of pages with equal payloads the one with the
smallest id is a ``response``; the others are ``revisit`` records, which carry
the payload's digest and length but not the payload. Archives are files of a
bounded number of records, written by Spark's text writer: the blank lines that
end a record are its line separator. Gzipped files are smaller; plain ones can be
read by many tasks each.

**Reading** must not trust the text ``WARC/1.1``, which a page may hold as well.

1. Each task cuts its piece of an archive at every such text and emits candidates:
   the offset of a possible record, and that of its successor by its own length.
   Adding up the lengths of the pieces before gives their offsets in the file.
2. Candidates that directly follow each other in a piece form runs. From the run
   at the start of a file, pointer jumping (each round doubles the distance) finds
   the runs that the chain of records really enters, and where it enters them.
3. Only candidates on that chain are records. Where payloads hold the text and so
   were cut apart, a second pass over the archives puts them together again.

A null payload is an empty one. A repeated page is written once for each row;
rows of the smallest id are all ``response``, and so are pages where no row of
the payload has an id. An empty table gives no records.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quayside.llm.texts import byte_column, written
from quayside.plans.workspace import Workspace

MAGIC, BLANK = b"WARC/1.1\r\n", b"\r\n\r\n"
RECORDS_PER_FILE = 50_000
#: Pages with smaller payloads are always written in full.
MIN_SHARED_BYTES = 0

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html" + BLANK
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Width of the ranges by which parts of a payload find their record.
_RANGE_BYTES = 65_536

_FIELD = re.compile(rb"(?:^|\r\n)([A-Za-z-]+): ([^\r\n]*)")
_CANDIDATE = (
    "file string, block long, start long, end long, run long, next long, page_id string, record_type string, "
    "refers_to string, payload_bytes long, payload_digest string"
)
_CANDIDATE_TYPES = [pa.string(), *[pa.int64()] * 5, *[pa.string()] * 3, pa.int64(), pa.string()]


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, refers_to, url: bytes, payload: bytes, date: str) -> bytes:
    """One record without the blank lines that end it."""
    block = b"" if refers_to is not None else _HTTP + payload
    sha = digest(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {sha}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(rb"[\x00-\x20]", lambda m: b"%%%02X" % m[0][0], url).decode("utf-8", "replace"),
        "WARC-Payload-Digest": f"sha1:{sha}",
        "Page-ID": page_id,
        "Refers-To-Page": refers_to,
        "Payload-Length": len(payload),
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(f"{k}: {v}" for k, v in fields.items() if v not in (None, ""))
    return MAGIC + head.encode() + BLANK + block


def write_archives(
    pages: DataFrame, path: str, date: str, min_shared_bytes: int = MIN_SHARED_BYTES, compression: str = "gzip"
) -> None:
    """Write ``(page_id, url, html)`` rows as WARC archives below ``path``, which must not exist.

    ``compression`` is ``gzip`` or ``none``.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    shared = rows.where(F.octet_length("html") >= min_shared_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    rows = rows.join(shared.where("copies > 1"), "sha", "left").select(
        "page_id", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"), "url", "html"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("page_id").to_pylist(), batch.column("refers_to").to_pylist()
            texts = byte_column(batch, "url"), byte_column(batch, "html")
            records = [_record(*row, date) for row in zip(*ids, *texts)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).cast(pa.string())], names=["value"])

    out = rows.mapInArrow(run, "value string").write.option("lineSep", BLANK.decode()).option("compression", compression)
    out.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _number(value: bytes | None) -> int | None:
    return int(value) if value and value.isdigit() and len(value) < 18 else None


def _candidate(chunk: bytes) -> tuple | None:
    """A possible record whose text behind the magic begins with ``chunk``; None if that is no header.

    Its size with the magic and the closing blank lines, page, type, referred page, and the
    payload's length and digest, which are None where the chunk ends before the payload does.
    """
    head, blank, rest = chunk.partition(BLANK)
    fields = dict(_FIELD.findall(head))
    size = _number(fields.get(b"Content-Length"))
    if not blank or size is None:
        return None
    get = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
    kind, length, sha = get(b"WARC-Type"), None, None
    if kind == "revisit":
        length, sha = _number(fields.get(b"Payload-Length")) or 0, (get(b"WARC-Payload-Digest") or "").removeprefix("sha1:")
    elif size <= len(rest):
        payload = rest[:size]
        if fields.get(b"Content-Type", b"").startswith(b"application/http"):
            payload = payload.partition(BLANK)[2]
        length, sha = len(payload), digest(payload)
    size += len(MAGIC) + len(head) + 2 * len(BLANK)
    return size, get(b"Page-ID"), kind, get(b"Refers-To-Page"), length, sha


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at the magic; a task reads a file, or a block of it, in order."""
    return spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("chunk"),
    )


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """``(file, block, start, end, chunk)`` rows; places count from the first chunk that belongs to the block."""
    now, at = None, 0
    for batch in batches:
        rows = []
        for file, block, chunk in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "chunk"))):
            if (file, block) != now:
                now, at = (file, block), 0
            end = at + len(chunk) + len(MAGIC)
            rows.append((file, block, at - len(MAGIC), end, chunk))
            at = end
        if rows:
            yield rows


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk; ``next`` is null where it is no record. A run has the place of its first candidate."""
    names = [part.split()[0] for part in _CANDIDATE.split(", ")]
    now, run, due = None, 0, None
    for placed in _placed(batches):
        rows = []
        for file, block, start, end, chunk in placed:
            if (file, block) != now or start != due:
                now, run = (file, block), start
            size, *fields = _candidate(chunk) or (None,) * 6
            due = None if size is None else start + size
            rows.append((file, block, start, end, run, due, *fields))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _CANDIDATE_TYPES)], names=names)


def _chunk_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for placed in _placed(batches):
        file, block, start, _, chunk = zip(*placed)
        columns = [pa.array(file), pa.array(block, pa.int64()), pa.array(start, pa.int64()), pa.array(chunk, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "start", "chunk"])


def _entered_runs(rows: DataFrame) -> DataFrame:
    """``(file, run, entry)``: the runs that the chain from each file's start enters, and where."""
    exits = rows.groupBy("file", "run").agg(F.max_by("next", "start").alias("start")).where("start is not null")
    to = exits.join(rows.select("file", "start", F.col("run").alias("to")), ["file", "start"])
    jump = to.select("file", "run", "to", F.col("start").alias("entry"))
    reached, known = rows.where("start = 0").select("file", "run", F.lit(0).cast("long").alias("entry")), -1
    while True:
        reached, jump = written(reached, "warc_reached"), written(jump, "warc_jumps")
        if (now := reached.count()) == known:
            return reached
        known = now
        ahead = reached.select("file", "run").join(jump, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = reached.unionByName(ahead).distinct()
        further = jump.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"), F.col("entry").alias("later"))
        jump = jump.join(further, ["file", "to"]).select("file", "run", F.col("beyond").alias("to"), F.col("later").alias("entry"))


def _whole_payloads(chunks: DataFrame, blocks: DataFrame, cut: DataFrame) -> DataFrame:
    """``(file, start, whole_bytes, whole_digest)`` of the records ``cut``, whose payloads hold the magic."""
    ranges = cut.select("file", F.col("start").alias("record"), "next").withColumn(
        "range", F.explode(F.sequence(F.expr(f"record div {_RANGE_BYTES}"), F.expr(f"next div {_RANGE_BYTES}")))
    )
    placed = chunks.mapInArrow(_chunk_places, "file string, block long, start long, chunk binary").join(blocks, ["file", "block"])
    placed = placed.withColumn("start", F.col("start") + F.col("before")).withColumn("range", F.expr(f"start div {_RANGE_BYTES}"))
    parts = placed.join(ranges, ["file", "range"]).where("start >= record and start < next")
    in_order = F.sort_array(F.collect_list(F.struct("start", "chunk")))
    parts = parts.groupBy("file", F.col("record").alias("start")).agg(F.transform(in_order, lambda p: p["chunk"]).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_candidate(MAGIC.join(parts))[4:] for parts in batch.column("parts").to_pylist()]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("start"), *columns], names=["file", "start", "whole_bytes", "whole_digest"]
            )

    return parts.mapInArrow(run, "file string, start long, whole_bytes long, whole_digest string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, without candidates inside payloads.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to``,
    the ids as text. Length and digest of a response are those of the payload read;
    they are null where the archive ends before the payload does.
    """
    chunks = _chunks(spark, path)
    found = written(chunks.mapInArrow(_candidates, _CANDIDATE), "warc_candidates")
    earlier = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = found.groupBy("file", "block").agg(F.max("end").alias("bytes"))
    blocks = written(blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")), "warc_blocks")
    found = found.join(blocks, ["file", "block"]).where("next is not null").withColumns(
        {c: F.col(c) + F.col("before") for c in ("start", "run", "next")}
    )
    entered = _entered_runs(found.select("file", "run", "start", "next"))
    records = found.join(entered, ["file", "run"]).where("start >= entry")
    cut = written(records.where("payload_digest is null").select("file", "start", "next"), "warc_cut_records")
    if not cut.isEmpty():
        records = records.join(_whole_payloads(chunks, blocks, cut), ["file", "start"], "left").withColumns(
            {f"payload_{c}": F.coalesce(f"payload_{c}", f"whole_{c}") for c in ("bytes", "digest")}
        )
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and return what reading them back gives."""
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")
    path = Workspace(spark, "warc").path("archives")
    write_archives(pages, path, "2024-01-01T00:00:00Z")
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
