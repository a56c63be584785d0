"""Dropping lines that many documents share: menus, notices, page furniture.

1. Every line is normalised (ASCII white space stripped at both ends, A-Z
   lower-cased), and those of at least ``MIN_CHARS`` characters are exploded as
   128-bit hashes, once per document.
2. The documents of each hash are counted. Counting goes by pairs of hash and
   document first, so a line that most documents hold is counted by many tasks.
3. A line that reaches ``MIN_DOCUMENTS`` documents stays only in the last of them,
   by ``doc_id``.
4. The hashes to drop go back to their documents, which are put together again
   from the remaining lines in their old order.

A document is known by its id and text: rows that are equal in both count once and
lose the same lines, and rows with a missing or repeated id are told apart by
their texts. A missing id comes before all others. A null or empty text is one
empty line, and a text that loses all its lines becomes empty. All columns are
carried along, whatever their names.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quayside.llm.texts import byte_column, read_documents, with_new_texts, written

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The hash of the normalised line; None where it has under ``min_chars`` characters."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc, hash)`` for every different line of a document; ``docs`` has ``doc`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for row, text in enumerate(byte_column(batch, "text")):
                found = {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
                rows += [row] * len(found)
                hashes += found
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(hashes, pa.binary())], names=["doc", "hash"])

    return docs.mapInArrow(run, StructType([docs.schema["doc"], StructField("hash", BinaryType())]))


def common_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(hash, last)`` for every line of at least ``min_documents`` documents, and the last of these."""
    found = lines.groupBy("hash").agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("last"))
    return found.where(F.col("documents") >= min_documents).select("hash", "last")


def _same_document(a: Column, b: Column) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])


def without_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(document, n_lines, n_dropped)`` for every row of ``docs``.

    ``document`` holds all columns of the row, its text without the dropped lines;
    ``n_chars`` follows the text where present. ``n_lines`` counts the lines before.
    """
    doc = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), doc.alias("doc"), "text")
    lines = written(line_hashes(rows.select("doc", "text"), min_chars), "line_hashes")
    surplus = lines.join(written(common_lines(lines, min_documents), "common_lines"), "hash").where(~_same_document(F.col("doc"), F.col("last")))
    surplus = surplus.groupBy(F.col("doc").alias("of")).agg(F.collect_set("hash").alias("drop"))
    joined = rows.select("document", "doc").join(surplus, _same_document(F.col("doc"), F.col("of")), "left").select("document", "drop")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = pa.RecordBatch.from_struct_array(batch.column("document"))
            drops = [set(drop or ()) for drop in batch.column("drop").to_pylist()]
            total, dropped = [], []
            for text, drop in zip(byte_column(document, "text"), drops):
                total.append(text.count(b"\n") + 1)
                dropped.append(sum(line_hash(line, min_chars) in drop for line in text.split(b"\n")) if drop else 0)

            def kept(row: int, text: bytes) -> bytes:
                return b"\n".join(x for x in text.split(b"\n") if line_hash(x, min_chars) not in drops[row]) if drops[row] else text

            columns = [with_new_texts(document, kept).to_struct_array(), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["document", "n_lines", "n_dropped"])

    return joined.mapInArrow(run, StructType([rows.schema["document"]]).add("n_lines", "long").add("n_dropped", "long"))


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without the lines that many of them share, with all their columns."""
    return without_common_lines(docs, min_chars, min_documents).select("document.*")


def document_line_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what stays."""
    found = without_common_lines(read_documents(spark, base_dir))
    kept = F.coalesce("document.text", F.lit("")).cast("binary")
    return found.select("document.doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))
