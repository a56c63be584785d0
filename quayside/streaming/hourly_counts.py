"""Streaming record counts per passenger class and landing hour.

Raw records streamed into the bronze table are joined with the file inventory
(a stream-static join) to get each file's landing time, the event time. A
watermark of 30 days bounds how late a file may land; records are counted in
one-hour tumbling windows per raw Pclass with a stateful aggregation whose
state lives in the stream's checkpoint. Each trigger emits the windows it
changed (update mode); every emission is written under its batch id, and the
current count of a window is the one from the latest batch that emitted it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import MANIFEST_COLUMNS
from quayside.operators.dedup import latest_per_key
from quayside.streaming.landing_stream import BATCH_COLUMN, session_with

WATERMARK = "30 days"
WINDOW = "1 hour"
#: The state has a row for each hour and class within the watermark, which needs few partitions.
STATE_PARTITIONS = 16
RAW_SCHEMA = "file_id bigint, " + ", ".join(f"{c} string" for c in MANIFEST_COLUMNS) + f", {BATCH_COLUMN} bigint"


def start_hourly_counts(
    spark: SparkSession,
    bronze_dir: str,
    files: DataFrame,
    updates_dir: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Count streamed records per (landing hour, Pclass) with a 30-day watermark."""
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATE_PARTITIONS)
    # Windows behind the watermark are dropped with the next records, not in a batch of their own.
    spark = session_with(spark, {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    records = spark.readStream.schema(RAW_SCHEMA).parquet(bronze_dir)
    timed = records.join(files.select("file_id", "landed_at"), "file_id")
    counts = (
        timed.withWatermark("landed_at", WATERMARK)
        .groupBy(F.window("landed_at", WINDOW), "Pclass")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("window.start").alias("window_start"), "Pclass", "records")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest emitted count of every (window_start, Pclass)."""
    updates = spark.read.schema(
        f"window_start timestamp, Pclass string, records bigint, {BATCH_COLUMN} bigint"
    ).parquet(updates_dir)
    return latest_per_key(updates, ["window_start", "Pclass"], [BATCH_COLUMN]).select(
        "window_start", "Pclass", "records"
    )
