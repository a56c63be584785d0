"""Jobs over files of any header: boarding desks beside manifests, and misdelimited rosters."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.casts import roster_int
from quayside.plans.voyage_reports import current_passengers, merge_versions
from quayside.plans.warehouse import replace_table
from quayside.plans.workspace import Workspace
from quayside.sources.headed import headed_records, value_of
from quayside.sources.manifests import manifest_records
from quayside.sources.tables import read_table


def load_headed_lines(lines: DataFrame, table: str, sep: str = ",") -> None:
    """Replace ``table`` with the records of the files, one text column for each name in any header.

    Table columns differ by more than case: a name that ``file_id`` or an earlier name has
    taken gets ``_2`` behind it, or the next free number.
    """
    records = headed_records(lines, sep=sep)
    heads = lines.where("line_no = 1").withColumn("line_no", F.lit(2)).unionByName(lines.where("line_no = 1"))
    places = headed_records(heads, sep=sep).select(F.posexplode("names").alias("place", "name")).where("name <> ''")
    names = [r["name"] for r in places.groupBy("name").agg(F.avg("place").alias("place")).orderBy("place", "name").collect()]
    columns = {"file_id": F.col("file_id")}
    for name in names:
        numbered = (name if n == 1 else f"{name}_{n}" for n in count(1))
        taken = {c.lower() for c in columns}
        columns[next(c for c in numbered if c.lower() not in taken)] = value_of(name)
    replace_table(records.select(*[value.alias(c) for c, value in columns.items()]), table)


def csv_files_to_named_table(spark: SparkSession, base_dir: str, table: str | None = None, sep: str = ",") -> DataFrame:
    """Load the boarding desks' files by their own column names and return the table, read by name."""
    if table is None:
        work = Workspace(spark, "named_table")
        work.ensure_namespace()
        table = work.table("boarding_records")
    load_headed_lines(read_table(spark, base_dir, "boarding_lines").drop("voyage_id"), table, sep)
    return spark.table(table)


def _boarding(spark: SparkSession, base_dir: str) -> DataFrame:
    records = headed_records(read_table(spark, base_dir, "boarding_lines"), ("voyage_id",))
    return records.select("file_id", "voyage_id", "line_no", *[value_of(n).alias(n) for n in ("PassengerId", "Name", "Sex")])


def _known_id() -> Column:
    trimmed = F.trim("PassengerId")
    return F.when(trimmed != "", trimmed)


def identity_conflicts(records: DataFrame) -> DataFrame:
    """Passengers with two different names or sexes, apart from case and spacing."""

    def values(column: str) -> Column:
        text = F.lower(F.trim(F.regexp_replace(column, r"\s+", " ")))
        return F.array_sort(F.collect_set(F.when(text != "", text)))

    found = records.withColumn("PassengerId", _known_id()).where(F.col("PassengerId").isNotNull())
    found = found.groupBy("voyage_id", "PassengerId").agg(
        values("Name").alias("names"), values("Sex").alias("sexes"), F.count(F.lit(1)).alias("records")
    )
    return found.where((F.size("names") > 1) | (F.size("sexes") > 1))


def passenger_identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity conflicts between all manifest and boarding records of a passenger."""
    columns = ["voyage_id", "PassengerId", "Name", "Sex"]
    listed = manifest_records(read_table(spark, base_dir, "manifest_lines"))
    return identity_conflicts(listed.select(columns).unionByName(_boarding(spark, base_dir).select(columns)))


def one_sided_passengers(listed: DataFrame, boarded: DataFrame) -> DataFrame:
    """Passengers that are only listed or only boarded, on voyages with boarding records."""
    key = ["voyage_id", "PassengerId"]
    boarded = boarded.withColumn("PassengerId", _known_id()).where(F.col("PassengerId").isNotNull())
    boarded = boarded.groupBy(*key).agg(F.max_by("Name", F.struct("file_id", "line_no")).alias("desk_name"), F.lit(True).alias("boarded"))
    listed = listed.join(boarded.select("voyage_id").distinct(), "voyage_id", "left_semi").select(*key, "Name", F.lit(True).alias("listed"))
    both = listed.join(boarded, key, "full").where("listed is null or boarded is null")
    return both.select(
        *key,
        F.when(F.col("listed"), "not_boarded").otherwise("not_listed").alias("status"),
        F.when(F.col("listed"), F.col("Name")).otherwise(F.col("desk_name")).alias("Name"),
    )


def boarding_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who was on the current passenger list but never boarded, and who boarded unlisted."""
    versions = merge_versions(None, manifest_records(read_table(spark, base_dir, "manifest_lines")))
    return one_sided_passengers(current_passengers(versions, read_table(spark, base_dir, "manifest_files")), _boarding(spark, base_dir))


def repaired_rows(lines: DataFrame) -> DataFrame:
    """People rows of files that are comma-delimited with a header, though meant to be tab-delimited."""
    records = headed_records(lines).withColumn("names", F.transform("names", lambda x: F.lower(x)))
    for name in ("id", "name", "age"):
        records = records.where(F.size(F.array_remove("names", name)) == F.size("names") - 1)  # once
    has_name = F.array_position("names", "name") <= F.col("n_fields")
    name = F.when(has_name, F.coalesce(value_of("name"), F.lit("")))
    return records.select(
        "file_id", "line_no", roster_int(value_of("id")).alias("id"), F.when(name != "\\N", name).alias("name"), roster_int(value_of("age")).alias("age")
    )


def roster_comma_file_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that wrongly comma-delimited roster files would have loaded."""
    columns = ["file_id", "line_no", "line"]
    tables = [read_table(spark, base_dir, t).select(columns) for t in ("roster_lines", "staff_lines")]
    return repaired_rows(tables[0].unionByName(tables[1]))


def list_completeness(records: DataFrame, files: DataFrame, voyages: DataFrame) -> DataFrame:
    """Per voyage, how many of its passengers were known when it sailed and when it arrived."""
    known = records.withColumn("PassengerId", _known_id()).where(F.col("PassengerId").isNotNull())
    known = known.join(files.select("file_id", "landed_at"), "file_id").groupBy("voyage_id", "PassengerId").agg(F.min("landed_at").alias("at"))
    by = lambda column: F.count(F.when(F.col("at") <= F.col(column), 1))
    rows = voyages.select("voyage_id", "departed_at", "arrived_at").join(known, "voyage_id", "left").groupBy("voyage_id", "departed_at", "arrived_at")
    counts = rows.agg(
        F.count("at").alias("passengers"), by("departed_at").alias("at_departure"), by("arrived_at").alias("_arrived"), F.max("at").alias("complete_at")
    )
    return counts.select(
        "voyage_id", "passengers", "at_departure", F.when(F.col("arrived_at").isNotNull(), F.col("_arrived")).alias("at_arrival"),
        F.when(F.col("passengers") > 0, F.col("at_departure") / F.col("passengers")).alias("share_at_departure"), "complete_at",
    )


def manifest_completeness_at_departure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each voyage's passenger list was at departure and at arrival."""
    records = manifest_records(read_table(spark, base_dir, "manifest_lines"))
    return list_completeness(records, read_table(spark, base_dir, "manifest_files"), read_table(spark, base_dir, "voyages"))
