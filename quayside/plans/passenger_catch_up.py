"""A lasting passenger table that each run brings up to date with the files that landed since.

The table is partitioned by load and ``Pclass``. A second table, named after it with
``_loads`` behind, says which load brought each file. A run takes the files that no load
has, stages and cleans only these, and writes them as the next load; its files are recorded
last. If a run fails before that, the next one has the same load number and replaces what
was written, so no row is missing or doubled.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.cleaning import CLEAN_COLUMNS, clean_passengers, duckdb_clean_sql
from quayside.plans.passenger_etl import first_class_sex_counts, manifest_inputs
from quayside.plans.table_jobs import CLEAN_DDL
from quayside.plans.warehouse import create_table, qualified, split_name
from quayside.plans.workspace import Workspace
from quayside.sources.bundles import stage_manifest_bundles
from quayside.sources.landing import read_manifest_csv
from quayside.sources.manifests import LISTED_RECORDS_SQL

PARTITIONS = ["load", "Pclass"]


def loads_table(table: str) -> str:
    """The name of the table that records the loads of ``table``."""
    db, name = split_name(table)
    return qualified(db, f"{name}_loads")


def catch_up(lines: DataFrame, files: DataFrame, table: str, landing: str, until: datetime | None = None) -> int:
    """Add the clean rows of all ``files`` that landed before ``until`` and aren't loaded yet; returns the load's number.

    ``table`` is ``namespace.name`` and is created if missing; ``landing`` is the folder to stage new files in.
    """
    spark, loads = lines.sparkSession, loads_table(table)
    create_table(spark, table, f"{CLEAN_DDL}, load int", partition_by=PARTITIONS, comment="clean passengers, added load by load")
    create_table(spark, loads, "file_id bigint, load int")
    number = (spark.table(loads).agg(F.max("load")).first()[0] or 0) + 1
    new = files if until is None else files.where(F.col("landed_at") < F.lit(until))
    new = new.select("file_id").distinct().join(spark.table(loads), "file_id", "left_anti")

    folder = f"{landing.rstrip('/')}/load={number}"
    stage_manifest_bundles(lines.join(new, "file_id", "left_semi"), folder)
    rows = clean_passengers(read_manifest_csv(spark, [folder], base_path=folder))
    stored = [c for c in CLEAN_COLUMNS if c != "Pclass"]
    rows.hint("rebalance", "Pclass").select(*stored, "Pclass").createOrReplaceTempView("new_passengers")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load = {number}, Pclass) SELECT * FROM new_passengers")
    spark.catalog.dropTempView("new_passengers")
    # One small file, so that the load counts as a whole or not at all.
    new.select("file_id", F.lit(number).alias("load")).coalesce(1).write.insertInto(loads)
    return number


def first_class_report(spark: SparkSession, table: str) -> DataFrame:
    """First-class passengers by sex, from a table that some earlier run has filled."""
    return first_class_sex_counts(spark.table(table))


def passenger_table_catch_up(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Bring the table up to date once for each year in which files landed; one row for each run."""
    lines, files = manifest_inputs(spark, base_dir)
    work = Workspace(spark, "catch_up")
    if table is None:
        work.ensure_namespace()
        table = work.table("passengers")
    landed = F.year(F.expr("to_utc_timestamp(landed_at, current_timezone())"))
    runs = []
    for (year,) in files.select(landed.alias("year")).where("year is not null").distinct().orderBy("year").collect():
        number = catch_up(lines, files, table, work.path("landing"), datetime(year + 1, 1, 1, tzinfo=timezone.utc))
        loaded = spark.table(loads_table(table)).where(F.col("load") == number).count()
        counts = spark.table(table).agg(F.count_if(F.col("load") == number), F.count("*"), F.count_if(F.col("Pclass") == "1")).first()
        runs.append((year, loaded, *counts))
    return spark.createDataFrame(runs, "year int, files bigint, rows_added bigint, rows_total bigint, first_class_total bigint")


# --- the same result stated in DuckDB SQL, used by the tests -----------------------

_YEAR = "year(landed_at AT TIME ZONE 'UTC')"
PASSENGER_TABLE_CATCH_UP_SQL = (
    f"WITH clean AS ({duckdb_clean_sql(LISTED_RECORDS_SQL)}), per_year AS (SELECT {_YEAR} AS year, count(DISTINCT f.file_id) AS files, "
    "count(c.file_id) AS added, count(c.file_id) FILTER (WHERE c.Pclass = '1') AS first_class "
    "FROM manifest_files f LEFT JOIN clean c ON c.file_id = f.file_id GROUP BY 1) "
    "SELECT CAST(year AS INTEGER) AS year, files, added AS rows_added, CAST(sum(added) OVER (ORDER BY year) AS BIGINT) AS rows_total, "
    "CAST(sum(first_class) OVER (ORDER BY year) AS BIGINT) AS first_class_total FROM per_year"
)
