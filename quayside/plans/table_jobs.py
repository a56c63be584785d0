"""Warehouse jobs over managed, external and partitioned tables.

* the strict typed load: every landed file is read under a fixed typed schema;
  a file with any value that does not parse, any record with the wrong number of
  fields, or a header that doesn't name the twelve columns, is rejected whole; accepted rows are inserted by position
  into a freshly recreated managed table;
* staging clean rows as CSV and reading them back;
* replacing, appending to, dropping and previewing tables, and listing a
  namespace's tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS
from quayside.functions.casts import strict_double, strict_int
from quayside.operators.cleaning import (
    CLEAN_COLUMNS,
    duckdb_clean_sql,
    duckdb_lenient_double,
    duckdb_strict_int,
)
from quayside.plans.passenger_etl import (
    PASSENGER_TABLE_SQL,
    clean_rows,
    manifest_inputs,
    run_passenger_etl,
)
from quayside.plans.roster_jobs import ingest_roster
from quayside.plans.warehouse import (
    create_table,
    drop_table,
    insert_select,
    qualified,
    replace_table,
    split_name,
    table_exists,
    table_inventory,
)
from quayside.plans.workspace import Workspace
from quayside.sources.landing import CSV_READ_OPTIONS, few_listing_tasks, header_names_all_columns, read_csv, read_staged_manifests, stage_csv, stage_manifest_files
from quayside.sources.manifests import LISTED_RECORDS_SQL, duckdb_csv_fields, header_lines, nonstandard_headers
from quayside.sources.roster import people_rows
from quayside.sources.tables import read_table

INT_COLUMNS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
DOUBLE_COLUMNS = {"Age", "Fare"}
TYPED_DDL = ", ".join(
    f"{c} {'int' if c in INT_COLUMNS else 'double' if c in DOUBLE_COLUMNS else 'string'}" for c in MANIFEST_COLUMNS
)
CLEAN_DDL = ", ".join(
    f"{c} {'int' if c == 'Survived' else 'double' if c in DOUBLE_COLUMNS else 'string'}" for c in CLEAN_COLUMNS
)
TYPED_TABLE = "passengers_typed"


def strict_value(c: str) -> F.Column:
    if c in INT_COLUMNS:
        return strict_int(c)
    if c in DOUBLE_COLUMNS:
        return strict_double(c)
    return F.col(c)


def typed_check(records: DataFrame) -> DataFrame:
    """file_id, the twelve typed columns and ``fails``: a value that does not parse or a bad shape."""
    fails = F.lit(False)
    for c in MANIFEST_COLUMNS:
        if c in INT_COLUMNS or c in DOUBLE_COLUMNS:
            fails = fails | (F.col(c).isNotNull() & strict_value(c).isNull())
    if "bad_shape" in records.columns:
        fails = fails | F.col("bad_shape")
    return records.select("file_id", *[strict_value(c).alias(c) for c in MANIFEST_COLUMNS], fails.alias("fails"))


def misheaded_files(lines: DataFrame) -> DataFrame:
    """``file_id`` of files whose first line is missing or doesn't name exactly the twelve columns, in any order."""
    headless = lines.groupBy("file_id").agg(F.max(F.col("line_no") == 1).alias("headed")).where("not headed").select("file_id")
    return header_lines(lines).where(~header_names_all_columns(F.col("names"))).select("file_id").union(headless).distinct()


def missing_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Inventory files with no staged folder (the listing is read, not the file contents)."""
    with few_listing_tasks(spark):
        staged = spark.read.format("binaryFile").option("basePath", folder).load(folder)
    present = staged.select(F.col("file_id").cast("bigint").alias("file_id")).distinct()
    return files.select("file_id").join(present, "file_id", "left_anti")


def recreate_typed_table(rows: DataFrame, name: str) -> None:
    """Recreate a managed typed table and insert the rows by position, swapping it in once it is filled."""
    spark = rows.sparkSession
    db, tname = split_name(name)
    staging = qualified(db, f"{tname}__load")
    drop_table(spark, staging)
    create_table(spark, staging, TYPED_DDL, comment="strict typed passenger load")
    insert_select(rows, staging)
    drop_table(spark, name)
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")


def run_typed_load(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    ws: Workspace,
    *,
    table: str = TYPED_TABLE,
    stage: bool = True,
) -> tuple[str, DataFrame]:
    """Strict typed load of every listed file; returns (table name, rejected files).

    The managed table is recreated under a staging name, filled by a positional
    insert and then swapped in, so a failed run leaves the previous table.
    """
    ws.ensure_namespace()
    landing = ws.path("landing", "manifests")
    if stage:
        stage_manifest_files(lines, landing)
    missing = missing_files(spark, landing, files)
    if missing.limit(1).count():
        ids = [r[0] for r in missing.limit(20).collect()]
        raise FileNotFoundError(f"landed files missing from {landing}: {ids}")
    records = read_staged_manifests(spark, landing, nonstandard_headers(lines), files, check_shape=True)
    # The checked rows serve both the per-file verdict and the insert: written once, parsed once.
    typed_check(records).write.parquet(ws.path("typed_load", "checked"))
    checked = spark.read.parquet(ws.path("typed_load", "checked"))
    rejected_ids = checked.groupBy("file_id").agg(F.max("fails").alias("fails")).where("fails").select("file_id")
    misheaded = misheaded_files(lines.join(files, "file_id", "left_semi"))
    rejected_ids.union(misheaded).distinct().join(files.select("file_id", "file_name"), "file_id", "left").write.parquet(ws.path("typed_load", "rejected_files"))
    rejected_files = spark.read.parquet(ws.path("typed_load", "rejected_files"))
    accepted = checked.join(rejected_files, "file_id", "left_anti").select(*MANIFEST_COLUMNS)
    name = ws.table(table)
    recreate_typed_table(accepted, name)
    return name, rejected_files


def declare_external_manifests(spark: SparkSession, name: str, folder: str) -> None:
    """Declare a typed external CSV table over staged manifest files (header skipped, strict)."""
    create_table(
        spark,
        name,
        TYPED_DDL,
        using="csv",
        options=CSV_READ_OPTIONS | {"header": "true", "mode": "FAILFAST", "recursiveFileLookup": "true"},
        location=folder,
        if_not_exists=False,
    )


# --- jobs of (spark, base_dir) ---------------------------------------------------


def passenger_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict typed load of every landed manifest file into a recreated managed table."""
    lines, files = manifest_inputs(spark, base_dir)
    name, _ = run_typed_load(spark, lines, files, Workspace(spark, "typed_load"))
    return spark.table(name)


def managed_table_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Any ten rows of the managed typed passenger table after the strict load."""
    lines, files = manifest_inputs(spark, base_dir)
    name, _ = run_typed_load(spark, lines, files, Workspace(spark, "typed_preview"))
    return spark.table(name).limit(n)


def passenger_insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed a managed table with the typed load's first class, then append every typed row."""
    lines, files = manifest_inputs(spark, base_dir)
    ws = Workspace(spark, "typed_insert")
    source, _ = run_typed_load(spark, lines, files, ws)
    target = ws.table("passengers_copy")
    create_table(spark, target, TYPED_DDL)
    insert_select(spark.table(source).where(F.col("Pclass") == 1), target)
    insert_select(spark.table(source), target)
    return spark.table(target)


def drop_external_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare and drop an external table over the staged files; the files keep their rows."""
    lines, _ = manifest_inputs(spark, base_dir)
    ws = Workspace(spark, "external_drop")
    ws.ensure_namespace()
    landing = ws.path("landing", "manifests")
    stage_manifest_files(lines, landing)
    name = ws.table("manifests_external")
    declare_external_manifests(spark, name, landing)
    drop_table(spark, name)
    exists = table_exists(spark, name)
    file_rows = read_csv(spark, landing, ", ".join(f"_c{i} string" for i in range(len(MANIFEST_COLUMNS))),
                         header=True, check_header=False).agg(F.count(F.lit(1)).alias("file_rows"))
    return file_rows.select(F.lit(exists).alias("table_exists"), "file_rows")


def passenger_stage_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean rows as CSV with a header to a landing folder and read them back."""
    ws = Workspace(spark, "stage_csv")
    folder = ws.path("landing", "clean_passengers")
    stage_csv(clean_rows(spark, base_dir), folder)
    return read_csv(spark, folder, CLEAN_DDL, header=True)


def passenger_table_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a managed table of roster rows with clean passengers outside class '3'."""
    ws = Workspace(spark, "table_replace")
    ws.ensure_namespace()
    name = ws.table("warehouse_rows")
    replace_table(people_rows(read_table(spark, base_dir, "roster_lines"), keep=()), name)
    clean = clean_rows(spark, base_dir)
    replace_table(clean.where(F.col("Pclass").isNull() | (F.col("Pclass") != "3")), name, partition_by=["Pclass"])
    return spark.table(name).select(*CLEAN_COLUMNS)


def warehouse_table_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the passenger ETL, the typed load and the roster ingest into one namespace; list its tables."""
    lines, files = manifest_inputs(spark, base_dir)
    ws = Workspace(spark, "warehouse")
    run_passenger_etl(spark, lines, files, ws)
    run_typed_load(spark, lines, files, ws, stage=False)
    ingest_roster(spark, read_table(spark, base_dir, "roster_lines"), ws)
    return table_inventory(spark, ws.namespace)


# --- the same results stated in DuckDB SQL, used by the tests ----------------------


def _typed_sql() -> str:
    fields = duckdb_csv_fields("line")
    recs = (
        "SELECT d.file_id, len(d.fields) AS width, "
        + f"list_sort(h.names) IS DISTINCT FROM list_sort({MANIFEST_COLUMNS}) AS misheaded, "
        + ", ".join(f"d.fields[list_position(h.names, '{c}')] AS {c}" for c in MANIFEST_COLUMNS)
        + f" FROM (SELECT file_id, {fields} AS fields FROM manifest_lines WHERE line_no > 1) d"
        + f" LEFT JOIN (SELECT file_id, {fields} AS names FROM manifest_lines WHERE line_no = 1) h"
        + " ON h.file_id = d.file_id WHERE d.file_id IN (SELECT file_id FROM manifest_files)"
    )

    def typed(c: str) -> str:
        if c in INT_COLUMNS:
            return duckdb_strict_int(c)
        if c in DOUBLE_COLUMNS:
            return duckdb_lenient_double(c)
        return c

    fails = " OR ".join(
        f"({c} IS NOT NULL AND ({typed(c)}) IS NULL)" for c in MANIFEST_COLUMNS if c in INT_COLUMNS | DOUBLE_COLUMNS
    )
    checked = (
        "SELECT file_id, " + ", ".join(f"{typed(c)} AS {c}" for c in MANIFEST_COLUMNS)
        + f", (width <> 12 OR misheaded OR {fails}) AS fails FROM ({recs})"
    )
    return (
        "SELECT " + ", ".join(MANIFEST_COLUMNS) + f" FROM ({checked}) c WHERE c.file_id NOT IN "
        f"(SELECT file_id FROM ({checked}) WHERE fails)"
    )


PASSENGER_TYPED_LOAD_SQL = _typed_sql()
PASSENGER_INSERT_SELECT_SQL = (
    f"SELECT * FROM ({PASSENGER_TYPED_LOAD_SQL}) WHERE Pclass = 1 UNION ALL SELECT * FROM ({PASSENGER_TYPED_LOAD_SQL})"
)
DROP_EXTERNAL_TABLE_SQL = "SELECT false AS table_exists, count(*) AS file_rows FROM manifest_lines WHERE line_no > 1"
_CLEAN_COLS = ", ".join(CLEAN_COLUMNS)
PASSENGER_STAGE_CSV_SQL = f"SELECT {_CLEAN_COLS} FROM ({duckdb_clean_sql(LISTED_RECORDS_SQL)})"
PASSENGER_TABLE_REPLACE_SQL = (
    f"SELECT * FROM ({PASSENGER_TABLE_SQL}) WHERE Pclass IS NULL OR Pclass <> '3'"
)
WAREHOUSE_TABLE_INVENTORY_SQL = (
    f"SELECT 'passengers' AS table_name, count(*) AS row_count FROM ({PASSENGER_TABLE_SQL}) UNION ALL "
    f"SELECT 'passengers_typed', count(*) FROM ({PASSENGER_TYPED_LOAD_SQL}) UNION ALL "
    "SELECT 'people', count(*) FROM roster_lines"
)
