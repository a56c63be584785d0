"""Every version of each passenger's record, with the time it began and ended.

A file counts from when it lands until a file that replaces it lands. At any
moment a passenger's record is that of the latest landed file that counts, and
files that land at once count at once. The history of a voyage follows from its
passengers' records in all files so far, so batches may come in any order, and
merging one again changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS
from quayside.plans.passenger_etl import manifest_inputs
from quayside.plans.voyage_reports import landing_batches, merge_into_versions
from quayside.plans.warehouse import replace_table, table_exists
from quayside.plans.workspace import Workspace
from quayside.sources.manifests import manifest_records

PASSENGER = ["voyage_id", "PassengerId"]
VALUES = MANIFEST_COLUMNS[1:]


def counting_times(files: DataFrame) -> DataFrame:
    """``(file_id, since, until)``: when each file counts; ``until`` is null while it does."""
    ends = files.where("replaces_file_id is not null").groupBy(F.col("replaces_file_id").alias("file_id")).agg(F.min("landed_at").alias("until"))
    times = files.select("file_id", F.col("landed_at").alias("since")).distinct().join(ends, "file_id", "left")
    return times.where("until is null or since < until")


def history_of(versions: DataFrame, files: DataFrame) -> DataFrame:
    """One row per unbroken period in which a passenger's record kept its values."""
    times = versions.select(*PASSENGER, "file_id").join(counting_times(files), "file_id")
    moments = times.select(*PASSENGER, F.explode(F.array("since", "until")).alias("at")).where("at is not null").distinct()
    # Meets only a passenger's own files, by their times alone; the values follow for the latest.
    counts = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    latest = moments.join(times, PASSENGER).where(counts).groupBy(*PASSENGER, "at").agg(F.max_by("file_id", F.struct("since", "file_id")).alias("file_id"))
    state = moments.join(latest, [*PASSENGER, "at"], "left").join(versions.drop("line_no"), [*PASSENGER, "file_id"], "left")
    state = state.select(*PASSENGER, "at", F.when(F.col("file_id").isNotNull(), F.struct(*VALUES)).alias("record"))

    in_time = W.partitionBy(*PASSENGER).orderBy("at")
    changes = state.withColumn("before", F.lag("record").over(in_time)).where(~F.col("record").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("at").over(in_time)).where("record is not null")
    return periods.select(*PASSENGER, "record.*", F.col("at").alias("valid_from"), "valid_to")


def merge_history(batch: DataFrame, landed: DataFrame, files: DataFrame, versions: str, history: str) -> None:
    """Merge the records of newly landed files into the tables ``versions`` and ``history``.

    ``landed`` lists the new files and ``files`` all so far. Only voyages of new
    files, and of files that these replace, get their history anew.
    """
    spark = batch.sparkSession
    merge_into_versions(batch, landed, files, versions)
    replaced = landed.select(F.col("replaces_file_id").alias("file_id")).where("file_id is not null")
    rows = spark.table(versions)
    new_files = landed.select("file_id").unionAll(replaced).distinct()
    voyages = rows.join(new_files, "file_id", "left_semi").select("voyage_id").distinct()
    merged = history_of(rows.join(voyages, "voyage_id", "left_semi"), files)
    if table_exists(spark, history):
        merged = merged.unionByName(spark.table(history).join(voyages, "voyage_id", "left_anti"))
    replace_table(merged, history)


def passenger_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the files in two batches by landing time, and return the history table."""
    lines, files = manifest_inputs(spark, base_dir)
    ws = Workspace(spark, "passenger_history")
    ws.ensure_namespace()
    versions, history = ws.table("passenger_versions"), ws.table("passenger_history")
    for landed, so_far in landing_batches(files):
        merge_history(manifest_records(lines, landed), landed, so_far, versions, history)
    return spark.table(history)
