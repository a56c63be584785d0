"""A passenger table partitioned by departure day, corrected by re-sent files.

A correction rewrites the days it touches and leaves the files of all others as
they are. Applying it again gives the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.cleaning import clean_passengers
from quayside.plans.passenger_etl import manifest_inputs
from quayside.plans.voyage_reports import utc_date
from quayside.plans.warehouse import overwrite_partitions, replace_table
from quayside.plans.workspace import Workspace
from quayside.sources.manifests import manifest_records
from quayside.sources.tables import read_table

DAILY_TABLE = "passengers_by_day"


def with_departure_day(files: DataFrame, voyages: DataFrame) -> DataFrame:
    """``(file_id, replaces_file_id, day)`` of the files whose voyage is known."""
    days = voyages.groupBy("voyage_id").agg(F.min(utc_date("departed_at")).alias("day"))
    return files.join(days, "voyage_id").select("file_id", "replaces_file_id", "day").distinct()


def rows_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Clean rows of these files with their file and day."""
    clean = clean_passengers(manifest_records(lines, files), keep=("file_id",))
    return clean.join(files.select("file_id", "day").distinct(), "file_id")


def replaced_files(files: DataFrame) -> DataFrame:
    return files.where("replaces_file_id is not null").select(F.col("replaces_file_id").alias("file_id")).distinct()


def touched_days(files: DataFrame, replaced: DataFrame) -> DataFrame:
    """Days of re-sent files and of the files they replace."""
    resent = files.where("replaces_file_id is not null").select("day")
    return resent.unionAll(files.join(replaced, "file_id", "left_semi").select("day")).distinct()


def apply_resent_files(lines: DataFrame, files: DataFrame, replaced: DataFrame, table: str) -> None:
    """Bring the rows of re-sent files into ``table`` and take those of replaced files out."""
    spark = lines.sparkSession
    resent = files.where("replaces_file_id is not null")
    days = touched_days(files, replaced)
    stored = spark.table(table)
    old = stored.join(days, "day", "left_semi").join(replaced.unionAll(resent.select("file_id")), "file_id", "left_anti")
    new = rows_of_files(lines, resent.join(replaced, "file_id", "left_anti"))
    rows = old.unionByName(new).select(stored.columns).hint("rebalance", "day")
    overwrite_partitions(rows, table)
    # A day without any row left is not overwritten, so it still holds replaced rows.
    spark.catalog.refreshTable(table)
    emptied = [r["day"] for r in spark.table(table).join(replaced, "file_id", "left_semi").select("day").distinct().collect()]
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (day = DATE '{day}')" for day in emptied))


def rows_by_day(table: DataFrame, name: str) -> DataFrame:
    return table.groupBy("day").agg(F.count(F.lit(1)).alias(name))


def resend_partition_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the first files, apply all re-sent ones, and compare each day's rows before and after."""
    lines, inventory = manifest_inputs(spark, base_dir)
    files, replaced = with_departure_day(inventory, read_table(spark, base_dir, "voyages")), replaced_files(inventory)
    ws = Workspace(spark, "daily_passengers")
    ws.ensure_namespace()
    table = ws.table(DAILY_TABLE)
    replace_table(rows_of_files(lines, files.where("replaces_file_id is null")), table, partition_by=["day"])
    rows_by_day(spark.table(table), "rows_before").write.parquet(ws.path("rows_before"))
    apply_resent_files(lines, files, replaced, table)
    counts = spark.read.parquet(ws.path("rows_before")).join(rows_by_day(spark.table(table), "rows_after"), "day", "full")
    return counts.join(touched_days(files, replaced).withColumn("touched", F.lit(True)), "day", "left").select(
        "day",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        F.coalesce("touched", F.lit(False)).alias("rewritten"),
    )
