"""The passenger ETL: landed manifest files to a table partitioned by class.

Extract: every file listed in ``manifest_files`` is staged in the landing folder
as a CSV file with its header and read back through Spark's CSV source, values
put under the names their own header gives. Transform: the cleaning transform
(casts, known-age filter, age group). Load: the whole table is replaced,
partitioned by ``Pclass``, through a staging table so that a failed run leaves
the previous table readable and a rerun gives the same table.

Reports then read the table through the catalog, so a filter on ``Pclass``
prunes to one partition folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.cleaning import CLEAN_COLUMNS, clean_passengers, duckdb_clean_sql
from quayside.plans.warehouse import partition_summary, replace_table
from quayside.plans.workspace import Workspace
from quayside import MANIFEST_COLUMNS
from quayside.sources.landing import header_names_all_columns, read_staged_manifests, stage_manifest_files
from quayside.sources.manifests import (
    LISTED_RECORDS_SQL,
    MANIFEST_RECORDS_SQL,
    header_lines,
    header_width,
    manifest_records,
    nonstandard_headers,
)
from quayside.sources.tables import read_table

PASSENGER_TABLE = "passengers"


def manifest_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed line table and the file inventory."""
    return read_table(spark, base_dir, "manifest_lines"), read_table(spark, base_dir, "manifest_files")


def clean_rows(spark: SparkSession, base_dir: str, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean passenger rows of every listed file, parsed directly from the landed lines.

    The same rows the ETL writes (duplicates and re-sent files kept), with
    optional provenance columns (``file_id``, ``voyage_id``, ``line_no``) in front.
    """
    lines, files = manifest_inputs(spark, base_dir)
    return clean_passengers(manifest_records(lines, files), keep=keep)


def read_listed_manifests(spark: SparkSession, landing: str, lines: DataFrame, files: DataFrame | None) -> DataFrame:
    """Staged records of the files that the inventory lists (of all when None)."""
    width = header_width(lines)
    return read_staged_manifests(spark, landing, nonstandard_headers(lines, width), files, width=width)


def run_passenger_etl(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    ws: Workspace,
    *,
    table: str = PASSENGER_TABLE,
    stage: bool = True,
) -> str:
    """Stage, read the listed files, clean and replace the partitioned table; return its name."""
    ws.ensure_namespace()
    landing = ws.path("landing", "manifests")
    if stage:
        stage_manifest_files(lines.join(files, "file_id", "left_semi"), landing)
    records = read_listed_manifests(spark, landing, lines, files)
    name = ws.table(table)
    replace_table(clean_passengers(records), name, partition_by=["Pclass"])
    return name


def read_passengers(spark: SparkSession, name: str) -> DataFrame:
    """The partitioned passenger table in the clean column order."""
    return spark.table(name).select(*CLEAN_COLUMNS)


def first_class_sex_counts(table: DataFrame) -> DataFrame:
    """Rows of partition Pclass = '1' counted per raw Sex value (NULL its own group)."""
    return table.where(F.col("Pclass") == "1").groupBy("Sex").agg(F.count(F.lit(1)).alias("count"))


# --- jobs of (spark, base_dir) ---------------------------------------------------


def passenger_etl_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ETL into a fresh namespace and return the table it wrote."""
    lines, files = manifest_inputs(spark, base_dir)
    name = run_passenger_etl(spark, lines, files, Workspace(spark, "passenger_etl"))
    return read_passengers(spark, name)


def first_class_sex_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ETL, then count first-class passengers by Sex reading one partition."""
    lines, files = manifest_inputs(spark, base_dir)
    name = run_passenger_etl(spark, lines, files, Workspace(spark, "passenger_report"))
    return first_class_sex_counts(spark.table(name))


def class_partition_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ETL, then read PassengerId, Sex, Pclass from the Pclass = '1' partition only."""
    lines, files = manifest_inputs(spark, base_dir)
    name = run_passenger_etl(spark, lines, files, Workspace(spark, "passenger_partition"))
    return spark.table(name).where(F.col("Pclass") == "1").select("PassengerId", "Sex", "Pclass")


def passenger_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ETL, then list its Pclass partitions with their row counts."""
    lines, files = manifest_inputs(spark, base_dir)
    name = run_passenger_etl(spark, lines, files, Workspace(spark, "passenger_partitions"))
    return partition_summary(spark, name)


def stage_and_scan_manifests(
    spark: SparkSession, lines: DataFrame, ws: Workspace, files: DataFrame | None = None
) -> DataFrame:
    """Stage the listed files (all when None), then scan them as CSV: file_id and twelve strings."""
    landing = ws.path("landing", "manifests")
    if files is not None:
        lines = lines.join(files, "file_id", "left_semi")
    stage_manifest_files(lines, landing)
    return read_listed_manifests(spark, landing, lines, files)


def manifest_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data record of every landed manifest file, scanned as CSV into twelve string columns."""
    lines, _ = manifest_inputs(spark, base_dir)
    return stage_and_scan_manifests(spark, lines, Workspace(spark, "manifest_scan")).select(*MANIFEST_COLUMNS)


def files_landed_between(files: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Inventory rows whose UTC landing date lies in [from_day, to_day]."""
    day = F.to_date(F.expr("to_utc_timestamp(landed_at, current_timezone())"))
    return files.where(day.between(F.to_date(F.lit(from_day)), F.to_date(F.lit(to_day))))


def manifest_scan_listed_files(
    spark: SparkSession, base_dir: str, from_day: str = "2024-04-01", to_day: str = "2024-04-30"
) -> DataFrame:
    """Raw records of the files that landed in a day range; other files are never opened.

    Each listed file's header must name the twelve manifest columns (in any
    order); a file that does not is reported and the scan stops.
    """
    lines, files = manifest_inputs(spark, base_dir)
    listed = files_landed_between(files, from_day, to_day)
    headers = header_lines(lines).join(listed, "file_id", "left_semi")
    bad = headers.where(~header_names_all_columns(F.col("names"))).select("file_id").distinct().limit(20).collect()
    if bad:
        raise ValueError(f"manifest files whose header does not name the twelve columns: {[r[0] for r in bad]}")
    scan = stage_and_scan_manifests(spark, lines, Workspace(spark, "listed_scan"), listed)
    return scan.select("file_id", *MANIFEST_COLUMNS)


def count_clean_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of clean passenger rows (duplicates and re-sent files counted as they are)."""
    return clean_rows(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


# --- the same results stated in DuckDB SQL, used by the tests ----------------------
# Written partitioned, a '' class reads back as NULL: both share the NULL partition.

_CLEAN = f"({duckdb_clean_sql(LISTED_RECORDS_SQL)})"
PASSENGER_TABLE_SQL = (
    "SELECT PassengerId, Survived, nullif(Pclass, '') AS Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, "
    f"Cabin, Embarked, AgeGroup FROM {_CLEAN}"
)
PASSENGER_ETL_PARTITIONED_SQL = PASSENGER_TABLE_SQL
FIRST_CLASS_SEX_REPORT_SQL = f"SELECT Sex, count(*) AS count FROM ({PASSENGER_TABLE_SQL}) WHERE Pclass = '1' GROUP BY Sex"
CLASS_PARTITION_READ_SQL = f"SELECT PassengerId, Sex, Pclass FROM ({PASSENGER_TABLE_SQL}) WHERE Pclass = '1'"
PASSENGER_PARTITION_SUMMARY_SQL = f"SELECT Pclass, count(*) AS count FROM ({PASSENGER_TABLE_SQL}) GROUP BY Pclass"
COUNT_CLEAN_PASSENGERS_SQL = f"SELECT count(*) AS row_count FROM {_CLEAN}"
MANIFEST_CSV_SCAN_SQL = f"SELECT {', '.join(MANIFEST_COLUMNS)} FROM ({MANIFEST_RECORDS_SQL})"
MANIFEST_SCAN_LISTED_FILES_SQL = (
    f"SELECT file_id, {', '.join(MANIFEST_COLUMNS)} FROM ({MANIFEST_RECORDS_SQL}) WHERE file_id IN "
    "(SELECT file_id FROM manifest_files WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) "
    "BETWEEN DATE '2024-04-01' AND DATE '2024-04-30')"
)
