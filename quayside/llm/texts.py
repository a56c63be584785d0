"""Reading texts inside Arrow batches, and words as bytes.

``bytes.lower`` changes only A-Z and ``bytes.split`` cuts at exactly the ASCII
white space (space and \\x09-\\x0D), so words of UTF-8 bytes need no decoding.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.plans.workspace import Workspace

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def byte_column(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column's values as UTF-8 bytes; null gives an empty text."""
    return [v or b"" for v in batch.column(name).cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it returns the new columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch))

    return df.mapInArrow(run, schema)


def with_new_texts(batch: pa.RecordBatch, function: Callable[[int, bytes], bytes | None]) -> pa.RecordBatch:
    """The batch with each text as ``function(row, text)`` returns it, and ``n_chars``, where present, to match.

    Rows whose text becomes None are dropped. Null texts and all other columns stay as they are.
    """
    old = batch.column("text").cast(pa.binary()).to_pylist()
    new = [None if text is None else function(i, text) for i, text in enumerate(old)]
    keep = pa.array([a is None or b is not None for a, b in zip(old, new)], pa.bool_())
    if old != new:
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, batch.schema.field(at), pa.array(new, pa.binary()).cast(batch.schema.field(at).type))
        at = batch.schema.get_field_index("n_chars")
        if at >= 0:
            sizes = [n if a == b or b is None else len(b.decode("utf-8", "replace")) for n, a, b in zip(batch.column(at).to_pylist(), old, new)]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(sizes, batch.schema.field(at).type))
    return batch.filter(keep)


def rewrite_texts(docs: DataFrame, function: Callable[[bytes], bytes | None]) -> DataFrame:
    """Documents with their texts as ``function`` returns them; see ``with_new_texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_new_texts(batch, lambda _, text: function(text))

    return docs.mapInArrow(run, docs.schema)


def written_to(df: DataFrame, path: str) -> DataFrame:
    """The rows written once and read back, so that nothing computes them again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a new folder of their own in the shared folder, and read back."""
    return written_to(df, Workspace(df.sparkSession, label).path("rows"))


class Scratch:
    """Tables of one search, which are removed once its result is written."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, Workspace(spark, label).path("scratch")

    def written(self, df: DataFrame, name: str) -> DataFrame:
        return written_to(df, f"{self.folder}/{name}")

    def remove(self) -> None:
        """Delete the folder, which this object named and filled itself."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
