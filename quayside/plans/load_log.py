"""Strict loads through a typed external table, with a log that says what stopped each file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS
from quayside.plans.passenger_etl import manifest_inputs
from quayside.plans.table_jobs import DOUBLE_COLUMNS, INT_COLUMNS, declare_external_manifests, recreate_typed_table, strict_value
from quayside.plans.warehouse import drop_table, replace_table
from quayside.plans.workspace import Workspace
from quayside.sources.headed import headed_records, value_of
from quayside.sources.landing import header_names_all_columns, stage_csv
from quayside.sources.manifests import header_lines

LOADED_TABLE, LOG_TABLE, EXTERNAL_TABLE = "passengers_loaded", "load_log", "passengers_landed"


def first_fault() -> Column:
    """What is wrong with a record: a field count other than twelve, else its leftmost bad value; null if nothing."""
    none = F.lit(None).cast("string")

    def fault(place: Column, column: Column, value: Column) -> Column:
        return F.struct("line_no", place.cast("int").alias("place"), column.alias("column"), value.alias("value"))

    bad = [
        F.when(F.col(c).isNotNull() & strict_value(c).isNull(), fault(F.array_position("names", c), F.lit(c), F.col(c)))
        for c in MANIFEST_COLUMNS
        if c in INT_COLUMNS | DOUBLE_COLUMNS
    ]
    return F.when(F.col("n_fields") != len(MANIFEST_COLUMNS), fault(F.lit(0), none, none)).otherwise(F.array_min(F.array(*bad)))


def load_log(files: DataFrame, lines: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per listed file: whether it loads, its rows, and its first fault."""
    landed = lines.groupBy("file_id").agg(F.max(F.col("line_no") == 1).alias("has_header"))
    other_headers = header_lines(lines).where(~header_names_all_columns(F.col("names"))).select("file_id", F.lit(True).alias("bad_header"))
    records = checked.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.min("fault").alias("fault"))
    rows = files.select("file_id").distinct().join(landed, "file_id", "left").join(other_headers.distinct(), "file_id", "left")
    no_header = ~F.col("has_header") | F.coalesce("bad_header", F.lit(False))
    status = F.when(F.col("has_header").isNull(), "missing").when(no_header | F.col("fault").isNotNull(), "rejected").otherwise("loaded")
    of_record = F.when(~no_header, F.col("fault"))
    return rows.join(records, "file_id", "left").select(
        "file_id",
        status.alias("status"),
        F.when(status == "loaded", F.coalesce("records", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(no_header, F.lit(1)).otherwise(of_record["line_no"]).cast("int").alias("bad_line_no"),
        of_record["column"].alias("bad_column"),
        of_record["value"].alias("bad_value"),
    )


def run_logged_load(lines: DataFrame, files: DataFrame, ws: Workspace) -> tuple[str, str]:
    """Load all files without a fault; returns the names of the loaded table and of the log.

    Records of such files are staged in the standard column order, declared as a
    typed external table that can be queried in place, and inserted from there.
    """
    spark = lines.sparkSession
    ws.ensure_namespace()
    listed = lines.join(files.select("file_id").distinct(), "file_id", "left_semi")
    records = headed_records(listed).withColumns({c: value_of(c) for c in MANIFEST_COLUMNS})
    records.select("file_id", *MANIFEST_COLUMNS, first_fault().alias("fault")).write.parquet(ws.path("load_log", "checked"))
    checked = spark.read.parquet(ws.path("load_log", "checked"))
    loaded, log, external = ws.table(LOADED_TABLE), ws.table(LOG_TABLE), ws.table(EXTERNAL_TABLE)
    replace_table(load_log(files, lines, checked), log)

    good = spark.table(log).where("status = 'loaded'").select("file_id")
    folder = ws.path("landing", "loadable")
    stage_csv(checked.join(good, "file_id", "left_semi").select(*[strict_value(c).alias(c) for c in MANIFEST_COLUMNS]), folder)
    drop_table(spark, external)
    declare_external_manifests(spark, external, folder)
    recreate_typed_table(spark.table(external), loaded)
    return loaded, log


def strict_load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed manifest files and return the log of the load."""
    lines, files = manifest_inputs(spark, base_dir)
    _, log = run_logged_load(lines, files, Workspace(spark, "logged_load"))
    return spark.table(log)
