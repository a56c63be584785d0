"""Alerts for voyages that fill up: the landed file that brings a voyage close to its berths.

Known passengers are the different ids in a voyage's files so far. They are kept
between micro-batches as a table of our own, each with the batch that first brought it:
a batch only adds ids that no earlier one has, and counts them file by file in the order
of landing. A voyage alerts once, and from then on nothing more is kept about it.

Both tables have a folder for each batch. A batch reads only those of earlier batches
and replaces its own, so a batch that runs again after a failure gives the same alert.
Files may come in any order within a batch, but batches must follow the order of landing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming.landing_stream import BATCH_COLUMN, start_landing_stream

KNOWN = "voyage_id bigint, passenger string, landed_at timestamp, file_id bigint"
ALERTS = "voyage_id bigint, file_id bigint, landed_at timestamp, passengers bigint, berths int"


def _table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(folder)


def start_berth_alerts(
    spark: SparkSession, landing: str, files: DataFrame, voyages: DataFrame, work_dir: str, *, tenths: int = 9, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Alert when a voyage's known passengers reach ``tenths`` tenths of its berths; see ``berth_alerts``.

    ``work_dir`` keeps the known passengers, the alerts and the stream's checkpoint between runs.
    """
    known_dir, alerts_dir = f"{work_dir.rstrip('/')}/known", f"{work_dir.rstrip('/')}/alerts"
    for folder, schema in ((known_dir, KNOWN), (alerts_dir, ALERTS)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}=-1")

    def add(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        known, alerts = (_table(spark, d, s).where(F.col(BATCH_COLUMN) < batch_id) for d, s in ((known_dir, KNOWN), (alerts_dir, ALERTS)))
        seen = records.select("file_id", F.trim("PassengerId").alias("passenger")).where("passenger <> ''")
        seen = seen.join(files.select("file_id", "voyage_id", "landed_at"), "file_id").join(alerts, "voyage_id", "left_anti")
        new = seen.groupBy("voyage_id", "passenger").agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
        # Known passengers grow without bound, so they are never broadcast.
        new = new.join(known.hint("merge"), ["voyage_id", "passenger"], "left_anti").select("voyage_id", "passenger", "first.*")
        new.write.mode("overwrite").parquet(f"{known_dir}/{BATCH_COLUMN}={batch_id}")

        new = _table(spark, known_dir, KNOWN).where(F.col(BATCH_COLUMN) == batch_id)
        before = known.groupBy("voyage_id").agg(F.count("*").alias("before"))
        so_far = F.sum("added").over(Window.partitionBy("voyage_id").orderBy("landed_at", "file_id"))
        counts = new.groupBy("voyage_id", "landed_at", "file_id").agg(F.count("*").alias("added")).join(before, "voyage_id", "left")
        counts = counts.withColumn("passengers", so_far + F.coalesce("before", F.lit(0))).join(voyages.select("voyage_id", "berths"), "voyage_id")
        full = counts.where(10 * F.col("passengers") >= tenths * F.col("berths"))
        first = full.groupBy("voyage_id").agg(F.min(F.struct("landed_at", "file_id", "passengers", "berths")).alias("first"))
        first.select("voyage_id", "first.*").write.mode("overwrite").parquet(f"{alerts_dir}/{BATCH_COLUMN}={batch_id}")

    return start_landing_stream(spark, landing, f"{work_dir.rstrip('/')}/checkpoint", add, max_files_per_trigger=max_files_per_trigger)


def berth_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts so far: the voyage, the file that caused it, and the passengers known after that file."""
    return _table(spark, f"{work_dir.rstrip('/')}/alerts", ALERTS).drop(BATCH_COLUMN)
