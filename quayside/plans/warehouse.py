"""Table management: namespaces, creation, safe replacement, inserts, drops,
inventories and partition summaries.

Replacing a table never leaves the name without readable data for longer than
a catalog rename: the new rows are written to a staging table first, and only
after that write succeeds is the old table dropped and the staging table
renamed. A failed write leaves the old table as it was.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.workspace import quote_ident


def split_name(qualified: str) -> tuple[str, str]:
    """('db', 'table') from a qualified, possibly back-quoted name."""
    parts = [p.strip("`") for p in qualified.split("`.`")] if "`.`" in qualified else qualified.split(".")
    if len(parts) != 2:
        raise ValueError(f"expected namespace.table, got {qualified!r}")
    return parts[0].strip("`"), parts[1].strip("`")


def qualified(db: str, table: str) -> str:
    return f"{quote_ident(db)}.{quote_ident(table)}"


def create_namespace(spark: SparkSession, db: str, location: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, optionally at a location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)}{loc}")


def create_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    *,
    comment: str | None = None,
    using: str = "parquet",
    options: dict[str, str] | None = None,
    location: str | None = None,
    if_not_exists: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """CREATE TABLE [IF NOT EXISTS] with a column list, format, options, partitions and comment.

    With ``if_not_exists`` a second create leaves the table and its rows alone.
    """
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    cmt = f" COMMENT '{comment}'" if comment else ""
    loc = f" LOCATION '{location}'" if location else ""
    ine = "IF NOT EXISTS " if if_not_exists else ""
    parts = f" PARTITIONED BY ({', '.join(map(quote_ident, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE {ine}{name} ({columns_ddl}) USING {using}{opts}{parts}{cmt}{loc}")


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment recorded for a table, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Comment'").collect()
    return rows[0]["data_type"] if rows else None


def table_exists(spark: SparkSession, name: str) -> bool:
    db, table = split_name(name)
    return spark.catalog.tableExists(f"{quote_ident(db)}.{quote_ident(table)}")


def drop_table(spark: SparkSession, name: str, *, if_exists: bool = True) -> None:
    """DROP TABLE: a managed table's data goes with it, an external table's files stay."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{name}")


def replace_table(df: DataFrame, name: str, *, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table ``name`` with ``df``, optionally partitioned.

    The rows go to a staging table first; only then is the old table dropped and
    the staging table renamed, so a failed write leaves the old table readable,
    partitions absent from ``df`` disappear, and ``df`` may read ``name`` itself.
    """
    spark = df.sparkSession
    db, table = split_name(name)
    staging = qualified(db, f"{table}__staging_{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        # A few files of good size per partition, instead of one per partition and task.
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").format("parquet").partitionBy(*partition_by)
    writer.saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, table)}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {qualified(db, table)}")
    if partition_by:
        spark.catalog.recoverPartitions(f"{db}.{table}")
    spark.catalog.refreshTable(f"{db}.{table}")


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``rows``, which may read it, have rows for."""
    conf, setting = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(setting)
    conf.set(setting, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(setting, before)


def insert_select(df: DataFrame, name: str) -> None:
    """INSERT INTO name SELECT ...: append rows matched to the table's columns by position.

    Columns are first cast to the target's types in the target's order, so a
    value can never land in a neighbouring column of another type.
    """
    target = df.sparkSession.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(target.fields)} columns, the rows have {len(df.columns)}")
    aligned = df.select(
        *[F.col(quote_ident(c)).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    )
    aligned.write.insertInto(name)


def scan_table(spark: SparkSession, name: str, equals: dict[str, object] | None = None) -> DataFrame:
    """SELECT * FROM name [WHERE col = value ...]; filters on partition columns prune folders."""
    df = spark.table(name)
    for c, v in (equals or {}).items():
        df = df.where(F.col(quote_ident(c)) == F.lit(v))
    return df


def table_inventory(spark: SparkSession, db: str) -> DataFrame:
    """(table_name, row_count) for every table of a namespace; temporary views are left out.

    The table list comes from the catalog; the counts run as one union job.
    """
    names = [t.name for t in spark.catalog.listTables(db) if not t.isTemporary]
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    counts = [
        spark.table(qualified(db, n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n.lower()).alias("table_name"), "row_count"
        )
        for n in sorted(names)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    db, table = split_name(name)
    return [c.name for c in spark.catalog.listColumns(f"{quote_ident(db)}.{quote_ident(table)}") if c.isPartition]


def partition_summary(spark: SparkSession, name: str) -> DataFrame:
    """One row per stored partition value with its row count."""
    cols = partition_columns(spark, name)
    if not cols:
        raise ValueError(f"{name} is not partitioned")
    return spark.table(name).groupBy(*[quote_ident(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("count")
    )
