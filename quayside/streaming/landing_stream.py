"""Streaming ingest of landed manifest files.

``start_landing_stream`` reads the landing folder as a file stream (staged
layout ``file_id=<id>/chunk=<n>/part-*``) and hands each micro-batch, parsed
into records under their own headers, to a batch writer. Writers put each
micro-batch in a folder named by its batch id and overwrite that folder, so a
batch replayed after a failure replaces its own output: together with the
stream's checkpoint (which records which files each batch holds) every file
lands exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.cleaning import CLEAN_COLUMNS, clean_passengers
from quayside.sources.landing import LISTING_SETTING, LISTING_TASKS, read_manifest_csv

LANDING_PARTITIONS = "file_id bigint, chunk int"
BATCH_COLUMN = "batch_id"


def landed_file_stream(
    spark: SparkSession, landing: str, *, max_files_per_trigger: int = 1000, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The paths of files as they land; what they hold is read batch by batch, under their own headers.

    ``max_bytes_per_trigger``, if given, bounds a batch by the size of its files instead of their number.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return (
        spark.readStream.format("binaryFile")
        .schema(f"path string, modificationTime timestamp, length long, content binary, {LANDING_PARTITIONS}")
        .option(limit[0], str(limit[1]))
        .load(landing)
        .select("path")
    )


def start_landing_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    max_bytes_per_trigger: int | None = None,
    name: str | None = None,
    sep: str = ",",
) -> StreamingQuery:
    """Start a stream that parses each micro-batch of landed files and calls ``write_batch``.

    ``write_batch(records, batch_id)`` gets file_id plus the twelve raw columns. Files may
    have further columns, or use another separator than a comma.
    With ``available_now`` the stream processes what has landed and stops. Every batch
    takes some seconds of its own, so where many small files land, ``max_bytes_per_trigger``
    serves better than a number of files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.toLocalIterator()]  # no more than a batch may hold
        records = read_manifest_csv(batch.sparkSession, paths, base_path=landing, partition_columns=LANDING_PARTITIONS, sep=sep)
        write_batch(records.drop("header", "chunk"), batch_id)

    stream = landed_file_stream(
        _listing_session(spark), landing, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger
    )
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _listing_session(spark: SparkSession) -> SparkSession:
    """A copy of the session for a stream, which lists the landing folder again and again.

    It lists in few tasks, and leaves out on which hosts each small file lies.
    """
    tasks = min(int(spark.conf.get(LISTING_SETTING)), LISTING_TASKS)
    return session_with(spark, {LISTING_SETTING: str(tasks), "spark.sql.sources.ignoreDataLocality": "true"})


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A copy of the session with some settings of its own, for a single stream."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def batch_folder_writer(table_dir: str, transform: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()):
    """A writer that puts batch ``n`` in ``<table_dir>/batch_id=<n>``, replacing that folder."""

    def write(records: DataFrame, batch_id: int) -> None:
        out = transform(records).write.mode("overwrite")
        if partition_by:
            out = out.partitionBy(*partition_by)
        out.parquet(f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def clean_ingest_writer(table_dir: str):
    """Clean each batch and append it to a passenger table partitioned by Pclass."""
    return batch_folder_writer(table_dir, clean_passengers, ("Pclass",))


def raw_records_writer(table_dir: str):
    """Keep each batch's raw records with their file_id (the bronze table).

    Another stream reads this table's files. A replayed batch that was already
    written in full is therefore left as it is: new files would be read again.
    """
    write = batch_folder_writer(table_dir, lambda r: r)

    def write_once(records: DataFrame, batch_id: int) -> None:
        if not _exists(records.sparkSession, f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}/_SUCCESS"):
            write(records, batch_id)

    return write_once


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a file is there, on whatever storage the path names."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def read_batch_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Read a batch-foldered table with a fixed schema (partition values stay text)."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table_dir).drop(BATCH_COLUMN)


CLEAN_SCHEMA = ", ".join(
    f"{c} {'int' if c == 'Survived' else 'double' if c in ('Age', 'Fare') else 'string'}" for c in CLEAN_COLUMNS
)


def read_ingested_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streamed passenger table in the clean column order."""
    return read_batch_table(spark, table_dir, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
