"""Voyage, file-inventory and passenger-identity reports.

Joins against ``voyages`` and ``manifest_files`` happen after the records are
aggregated per voyage or per file wherever the report allows, so the large
record table is only ever pre-aggregated and never shuffled whole for a join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import surname
from quayside.operators.components import component_roots
from quayside.operators.dedup import latest_per_key
from quayside.plans.manifest_checks import records_per_file
from quayside.plans.warehouse import overwrite_partitions, replace_table, table_exists
from quayside.plans.workspace import Workspace
from quayside.sources.manifests import MANIFEST_RECORDS_SQL, manifest_records
from quayside.sources.tables import read_table
from quayside import MANIFEST_COLUMNS


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.expr(f"to_utc_timestamp({ts}, current_timezone())"))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest_records(read_table(spark, base_dir, "manifest_lines"))


def _passenger_id() -> F.Column:
    """Trimmed PassengerId, NULL when missing or empty."""
    t = F.trim("PassengerId")
    return F.when(t != "", t)


# --- per voyage ------------------------------------------------------------------


def passengers_per_voyage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records and files per voyage, with ship, origin port and departure."""
    per_voyage = read_table(spark, base_dir, "manifest_lines").where("line_no > 1").groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("file_id").alias("files")
    )
    voyages = read_table(spark, base_dir, "voyages").select("voyage_id", "ship_name", "origin_port", "departed_at")
    return per_voyage.join(voyages, "voyage_id", "left").select(
        "voyage_id", "ship_name", "origin_port", "departed_at", "records", "files"
    )


def voyage_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voyages with records and raw records per departure month (UTC)."""
    per_voyage = read_table(spark, base_dir, "manifest_lines").where("line_no > 1").groupBy("voyage_id").agg(F.count(F.lit(1)).alias("records"))
    voyages = read_table(spark, base_dir, "voyages").select("voyage_id", "departed_at")
    return (
        per_voyage.join(voyages, "voyage_id", "inner")
        .groupBy(F.trunc(utc_date("departed_at"), "MM").alias("month"))
        .agg(F.countDistinct("voyage_id").alias("voyages"), F.sum("records").alias("records"))
    )


def distinct_passengers(records: DataFrame) -> DataFrame:
    """(voyage_id, PassengerId): distinct trimmed, non-empty passenger ids per voyage."""
    return records.select("voyage_id", _passenger_id().alias("PassengerId")).where(
        F.col("PassengerId").isNotNull()
    ).distinct()


def voyage_overbooking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voyages whose distinct manifest passengers exceed their berths."""
    counts = distinct_passengers(_records(spark, base_dir)).groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("passengers")
    )
    voyages = read_table(spark, base_dir, "voyages").select("voyage_id", "voyage_code", "berths")
    return (
        voyages.join(counts, "voyage_id")
        .where(F.col("passengers") > F.col("berths"))
        .select("voyage_id", "voyage_code", "berths", "passengers", (F.col("passengers") - F.col("berths")).alias("excess"))
    )


def voyage_berth_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every voyage's distinct manifest passengers against its berths (0 passengers when none landed)."""
    counts = distinct_passengers(_records(spark, base_dir)).groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("passengers")
    )
    voyages = read_table(spark, base_dir, "voyages").select("voyage_id", "voyage_code", "berths")
    joined = voyages.join(counts, "voyage_id", "left").withColumn("passengers", F.coalesce("passengers", F.lit(0)).cast("bigint"))
    return joined.select(
        "voyage_id",
        "voyage_code",
        "berths",
        "passengers",
        F.when(F.col("berths") > 0, F.col("passengers") / F.col("berths")).cast("double").alias("utilisation"),
    )


def surname_groups_per_voyage(spark: SparkSession, base_dir: str, min_size: int = 5) -> DataFrame:
    """Surname groups of at least ``min_size`` distinct passenger ids on a voyage."""
    rec = _records(spark, base_dir).select("voyage_id", surname("Name").alias("surname"), "PassengerId")
    return (
        rec.where(F.col("surname").isNotNull() & F.col("PassengerId").isNotNull())
        .select("voyage_id", "surname", "PassengerId")
        .distinct()
        .groupBy("voyage_id", "surname")
        .agg(F.count(F.lit(1)).alias("passengers"))
        .where(F.col("passengers") >= min_size)
    )


def ticket_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many parties (passengers sharing a ticket on a voyage) there are of each size."""
    rec = _records(spark, base_dir).where(F.col("PassengerId").isNotNull())
    current = latest_per_key(
        rec.select("voyage_id", "PassengerId", "Ticket", "file_id", "line_no"),
        ["voyage_id", "PassengerId"],
        ["file_id", "line_no"],
    )
    parties = current.where(F.col("Ticket").isNotNull()).groupBy("voyage_id", "Ticket").agg(
        F.count(F.lit(1)).alias("size")
    )
    return parties.groupBy("size").agg(F.count(F.lit(1)).alias("parties"))


def travel_group_edges(records: DataFrame) -> DataFrame:
    """(voyage_id, PassengerId, kind, token) links: a shared ticket or a shared cabin token."""
    base = records.select("voyage_id", _passenger_id().alias("PassengerId"), "Ticket", "Cabin").where(
        F.col("PassengerId").isNotNull()
    )
    tickets = base.where(F.col("Ticket").isNotNull()).select(
        "voyage_id", "PassengerId", F.lit("T").alias("kind"), F.col("Ticket").alias("token")
    )
    cabins = (
        base.where(F.col("Cabin").isNotNull())
        .select("voyage_id", "PassengerId", F.explode(F.split("Cabin", " ")).alias("token"))
        .where(F.col("token") != "")
        .select("voyage_id", "PassengerId", F.lit("C").alias("kind"), "token")
    )
    # A passenger with neither still forms a group of one: link it to its own id.
    selves = base.select("voyage_id", "PassengerId", F.lit("P").alias("kind"), F.col("PassengerId").alias("token"))
    return tickets.unionByName(cabins).unionByName(selves).distinct()


def travel_group_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel groups: passengers linked through a shared ticket or cabin on one voyage."""
    work = Workspace(spark, "travel_groups")
    travel_group_edges(_records(spark, base_dir)).write.parquet(work.path("edges"))
    return travel_groups(spark.read.parquet(work.path("edges")), work)


def travel_groups(edges: DataFrame, work: Workspace) -> DataFrame:
    """Groups of members that share keys, named by their smallest passenger id.

    Members get numbers first, so that only numbers spread through the graph.
    Each key links its members to its smallest one, never member to member.
    """
    member = ["voyage_id", "PassengerId"]
    edges.select(*member).distinct().withColumn("node", F.monotonically_increasing_id()).write.parquet(work.path("members"))
    members = edges.sparkSession.read.parquet(work.path("members"))
    held = edges.join(members, member).select("voyage_id", "kind", "token", "node")
    first = held.groupBy("voyage_id", "kind", "token").agg(F.min("node").alias("first"))
    links = held.join(first, ["voyage_id", "kind", "token"]).where("node <> first")
    roots = component_roots(links, "node", "first", work.path("components"))
    grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = grouped.groupBy("root").agg(F.min("PassengerId").alias("group_id"), F.count(F.lit(1)).alias("size"))
    return grouped.join(named, "root").select(*member, "group_id", "size")


# --- files ------------------------------------------------------------------------


def late_files(files: DataFrame, voyages: DataFrame) -> DataFrame:
    """Files landed after their voyage's arrival (or > 30 days after departure when no arrival)."""
    v = voyages.select("voyage_id", "departed_at", "arrived_at")
    late = F.when(
        F.col("arrived_at").isNotNull(), F.col("landed_at") > F.col("arrived_at")
    ).otherwise(F.col("landed_at") > F.col("departed_at") + F.expr("INTERVAL 30 DAYS"))
    delay = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("departed_at"))) / F.lit(86_400_000_000)
    ).cast("int")
    return files.join(v, "voyage_id", "left").withColumn("is_late", F.coalesce(late, F.lit(False))).withColumn(
        "delay_days", delay
    )


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest files that landed after their voyage arrived, with whole days since departure."""
    files = read_table(spark, base_dir, "manifest_files")
    voyages = read_table(spark, base_dir, "voyages")
    return late_files(files, voyages).where("is_late").select("file_id", "voyage_id", "landed_at", "delay_days")


def office_delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, re-sends, late files and undeclared row counts per sending office."""
    files = read_table(spark, base_dir, "manifest_files")
    voyages = read_table(spark, base_dir, "voyages")
    return late_files(files, voyages).groupBy("office").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("replaces_file_id").alias("resends"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        F.count(F.when(F.col("declared_rows").isNull(), 1)).alias("undeclared"),
    )


def daily_landing_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and their data records landed per UTC day."""
    files = read_table(spark, base_dir, "manifest_files").select("file_id", "landed_at")
    per_file = records_per_file(read_table(spark, base_dir, "manifest_lines"))
    return (
        files.join(per_file, "file_id", "left")
        .groupBy(utc_date("landed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))
    )


# --- current passenger table ----------------------------------------------------------


UPSERT_COLUMNS = ["voyage_id", "PassengerId"] + MANIFEST_COLUMNS[1:] + ["file_id", "landed_at"]


#: A passenger has one version in each file.
VERSION_KEY = ["voyage_id", "PassengerId", "file_id"]


def _version_rows(batch: DataFrame) -> DataFrame:
    rows = batch.withColumn("PassengerId", _passenger_id()).where(F.col("PassengerId").isNotNull())
    return rows.select("voyage_id", "PassengerId", *MANIFEST_COLUMNS[1:], "file_id", "line_no")


def merge_versions(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Every passenger's latest record in each file, from earlier merges and a new batch of records.

    Records are kept per file, as a file that replaces another may leave out
    passengers whose record in an older file then counts again. Merging is
    therefore independent of order, and merging a batch again changes nothing.
    """
    rows = _version_rows(batch)
    if known is not None:
        rows = rows.unionByName(known)
    return latest_per_key(rows, VERSION_KEY, ["line_no"])


def landing_batches(files: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The inventory in two batches by landing time: each one's files, and all files so far."""
    middle = F.lit(files.agg(F.percentile_approx("landed_at", 0.5)).first()[0])
    early = F.coalesce(F.col("landed_at") <= middle, F.lit(False))
    return [(files.where(early), files.where(early)), (files.where(~early), files)]


def merge_into_versions(batch: DataFrame, landed: DataFrame, files: DataFrame, table: str) -> None:
    """Merge the records of the files ``landed`` into a table of versions, which is made if missing.

    The table is partitioned by the day a file landed (``files`` lists all so far), and
    only the days of ``landed`` are read and rewritten. Merging a batch again changes nothing.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.min(utc_date("landed_at")), F.lit("1970-01-01").cast("date"))  # that of files without a time
    days = files.join(landed, "file_id", "left_semi").groupBy("file_id").agg(day.alias("landed_on"))
    rows = _version_rows(batch).join(days, "file_id")
    known = table_exists(spark, table)
    if known:
        rows = rows.unionByName(spark.table(table).join(days.select("landed_on").distinct(), "landed_on", "left_semi"))
    merged = latest_per_key(rows, VERSION_KEY, ["line_no"])
    if known:
        overwrite_partitions(merged.select(spark.table(table).columns).hint("rebalance", "landed_on"), table)
        spark.catalog.refreshTable(table)
    else:
        replace_table(merged, table, partition_by=["landed_on"])


def current_passengers(versions: DataFrame, files: DataFrame) -> DataFrame:
    """One row per passenger: the record of the latest landed file that no other file replaces."""
    superseded = files.where(F.col("replaces_file_id").isNotNull()).select(F.col("replaces_file_id").alias("file_id"))
    live = files.select("file_id", "landed_at").join(superseded.distinct(), "file_id", "left_anti")
    latest = latest_per_key(versions.join(live, "file_id"), ["voyage_id", "PassengerId"], ["landed_at", "file_id", "line_no"])
    return latest.select(*UPSERT_COLUMNS)


def manifest_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the landed files batch by batch into a lasting table and return the current passengers."""
    lines, files = read_table(spark, base_dir, "manifest_lines"), read_table(spark, base_dir, "manifest_files")
    ws = Workspace(spark, "manifest_current")
    ws.ensure_namespace()
    name = ws.table("passenger_versions")
    for landed, so_far in landing_batches(files):
        batch = manifest_records(lines.join(landed, "file_id", "left_semi"))
        merge_into_versions(batch, landed, so_far, name)
    return current_passengers(spark.table(name), files)


# --- the same results stated in DuckDB SQL, used by the tests ----------------------

_RECORDS = f"({MANIFEST_RECORDS_SQL})"
_PID = "nullif(trim(PassengerId, ' '), '')"
_UTC = "AT TIME ZONE 'UTC'"

PASSENGERS_PER_VOYAGE_SQL = (
    "SELECT r.voyage_id, v.ship_name, v.origin_port, v.departed_at, r.records, r.files FROM "
    f"(SELECT voyage_id, count(*) AS records, count(DISTINCT file_id) AS files FROM {_RECORDS} GROUP BY voyage_id) r "
    "LEFT JOIN voyages v ON v.voyage_id = r.voyage_id"
)
VOYAGE_MONTHLY_VOLUME_SQL = (
    f"SELECT CAST(date_trunc('month', v.departed_at {_UTC}) AS DATE) AS month, count(DISTINCT r.voyage_id) AS voyages, "
    f"count(*) AS records FROM {_RECORDS} r JOIN voyages v ON v.voyage_id = r.voyage_id GROUP BY 1"
)
VOYAGE_OVERBOOKING_SQL = (
    "SELECT v.voyage_id, v.voyage_code, v.berths, p.passengers, p.passengers - v.berths AS excess FROM voyages v "
    f"JOIN (SELECT voyage_id, count(DISTINCT {_PID}) AS passengers FROM {_RECORDS} GROUP BY voyage_id) p "
    "ON p.voyage_id = v.voyage_id WHERE p.passengers > v.berths"
)
VOYAGE_BERTH_UTILISATION_SQL = (
    "SELECT v.voyage_id, v.voyage_code, v.berths, CAST(coalesce(p.passengers, 0) AS BIGINT) AS passengers, "
    "CASE WHEN v.berths > 0 THEN CAST(coalesce(p.passengers, 0) AS DOUBLE) / v.berths END AS utilisation "
    f"FROM voyages v LEFT JOIN (SELECT voyage_id, count(DISTINCT {_PID}) AS passengers FROM {_RECORDS} "
    "GROUP BY voyage_id) p ON p.voyage_id = v.voyage_id"
)
SURNAME_GROUPS_PER_VOYAGE_SQL = (
    "SELECT voyage_id, surname, count(DISTINCT PassengerId) AS passengers FROM (SELECT voyage_id, PassengerId, "
    "CASE WHEN strpos(trim(Name, ' '), ',') > 0 THEN split_part(trim(Name, ' '), ',', 1) END AS surname "
    f"FROM {_RECORDS}) WHERE surname IS NOT NULL GROUP BY voyage_id, surname HAVING count(DISTINCT PassengerId) >= 5"
)
TICKET_GROUP_SIZES_SQL = (
    "SELECT size, count(*) AS parties FROM (SELECT voyage_id, Ticket, count(*) AS size FROM ("
    "SELECT voyage_id, PassengerId, arg_max_null(Ticket, (file_id, line_no)) AS Ticket "
    f"FROM {_RECORDS} WHERE PassengerId IS NOT NULL GROUP BY voyage_id, PassengerId) "
    "WHERE Ticket IS NOT NULL GROUP BY voyage_id, Ticket) GROUP BY size"
)
_LATE = (
    "CASE WHEN v.arrived_at IS NOT NULL THEN f.landed_at > v.arrived_at "
    "ELSE f.landed_at > v.departed_at + INTERVAL 30 DAY END"
)
LATE_FILE_REPORT_SQL = (
    "SELECT f.file_id, f.voyage_id, f.landed_at, "
    "CAST(floor((epoch_us(f.landed_at) - epoch_us(v.departed_at)) / 86400000000.0) AS INTEGER) AS delay_days "
    f"FROM manifest_files f JOIN voyages v ON v.voyage_id = f.voyage_id WHERE {_LATE}"
)
OFFICE_DELIVERY_SUMMARY_SQL = (
    "SELECT f.office, count(*) AS files, count(f.replaces_file_id) AS resends, "
    f"count(*) FILTER (WHERE coalesce({_LATE}, false)) AS late, "
    "count(*) FILTER (WHERE f.declared_rows IS NULL) AS undeclared "
    "FROM manifest_files f LEFT JOIN voyages v ON v.voyage_id = f.voyage_id GROUP BY f.office"
)
DAILY_LANDING_VOLUME_SQL = (
    f"SELECT CAST(f.landed_at {_UTC} AS DATE) AS day, count(*) AS files, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records "
    "FROM manifest_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM manifest_lines WHERE line_no > 1 "
    "GROUP BY file_id) r ON r.file_id = f.file_id GROUP BY 1"
)
MANIFEST_LATEST_UPSERT_SQL = (
    "SELECT voyage_id, PassengerId, "
    + ", ".join(f"arg_max_null({c}, (landed_at, file_id, line_no)) AS {c}" for c in MANIFEST_COLUMNS[1:] + ["file_id", "landed_at"])
    + f" FROM (SELECT r.*, {_PID.replace('PassengerId', 'r.PassengerId')} AS pid, f.landed_at FROM {_RECORDS} r "
    "JOIN manifest_files f ON f.file_id = r.file_id WHERE r.file_id NOT IN "
    "(SELECT replaces_file_id FROM manifest_files WHERE replaces_file_id IS NOT NULL)) "
    "WHERE pid IS NOT NULL GROUP BY voyage_id, pid"
).replace("SELECT voyage_id, PassengerId, ", "SELECT voyage_id, pid AS PassengerId, ", 1)


# --- re-sent batches -------------------------------------------------------------------------


def resend_changes(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per re-sent file: passengers added, dropped, changed and unchanged against the file it replaces.

    Passengers are trimmed, non-empty PassengerIds; within one file the record
    on the last line stands for the passenger. Records are compared on the
    eleven other raw values, NULL equal to NULL.
    """
    values = MANIFEST_COLUMNS[1:]
    per_file = latest_per_key(
        records.withColumn("pid", _passenger_id()).where(F.col("pid").isNotNull()).select("file_id", "pid", "line_no", *values),
        ["file_id", "pid"],
        ["line_no"],
    ).select("file_id", "pid", F.struct(*values).alias("rec"))
    pairs = files.where(F.col("replaces_file_id").isNotNull()).select(
        "file_id", F.col("replaces_file_id").alias("old_file_id")
    )
    new = per_file.join(pairs, "file_id").select("file_id", "old_file_id", "pid", F.col("rec").alias("new_rec"))
    old = per_file.join(pairs.withColumnRenamed("file_id", "new_file_id"), per_file["file_id"] == F.col("old_file_id")).select(
        F.col("new_file_id").alias("file_id"), "old_file_id", "pid", F.col("rec").alias("old_rec")
    )
    both = new.join(old, ["file_id", "old_file_id", "pid"], "full")
    counts = both.groupBy("file_id", "old_file_id").agg(
        F.count(F.when(F.col("old_rec").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("new_rec").isNull(), 1)).alias("dropped"),
        F.count(F.when(F.col("new_rec").isNotNull() & F.col("old_rec").isNotNull() & ~F.col("new_rec").eqNullSafe(F.col("old_rec")), 1)).alias("changed"),
        F.count(F.when(F.col("new_rec").eqNullSafe(F.col("old_rec")), 1)).alias("unchanged"),
    )
    return pairs.join(counts, ["file_id", "old_file_id"], "left").select(
        "file_id",
        F.col("old_file_id").alias("replaces_file_id"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["added", "dropped", "changed", "unchanged"]],
    )


def resend_record_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each re-sent manifest batch changed against the batch it replaces."""
    return resend_changes(_records(spark, base_dir), read_table(spark, base_dir, "manifest_files"))


_PER_FILE = (
    "SELECT file_id, pid, "
    + ", ".join(f"arg_max_null({c}, line_no) AS {c}" for c in MANIFEST_COLUMNS[1:])
    + f" FROM (SELECT *, {_PID} AS pid FROM {_RECORDS}) WHERE pid IS NOT NULL GROUP BY file_id, pid"
)
_SAME = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in MANIFEST_COLUMNS[1:])
RESEND_RECORD_CHANGES_SQL = (
    f"WITH per_file AS ({_PER_FILE}), "
    "pairs AS (SELECT file_id, replaces_file_id FROM manifest_files WHERE replaces_file_id IS NOT NULL), "
    "n AS (SELECT p.file_id, p.replaces_file_id, f.* EXCLUDE (file_id) FROM pairs p JOIN per_file f ON f.file_id = p.file_id), "
    "o AS (SELECT p.file_id, p.replaces_file_id, f.* EXCLUDE (file_id) FROM pairs p JOIN per_file f ON f.file_id = p.replaces_file_id), "
    "b AS (SELECT coalesce(n.file_id, o.file_id) AS file_id, coalesce(n.replaces_file_id, o.replaces_file_id) AS rf, "
    f"n.pid AS npid, o.pid AS opid, ({_SAME}) AS same FROM n FULL JOIN o ON n.file_id = o.file_id AND n.pid = o.pid) "
    "SELECT p.file_id, p.replaces_file_id, "
    "count(*) FILTER (WHERE b.npid IS NOT NULL AND b.opid IS NULL) AS added, "
    "count(*) FILTER (WHERE b.npid IS NULL AND b.opid IS NOT NULL) AS dropped, "
    "count(*) FILTER (WHERE b.npid IS NOT NULL AND b.opid IS NOT NULL AND NOT b.same) AS changed, "
    "count(*) FILTER (WHERE b.npid IS NOT NULL AND b.opid IS NOT NULL AND b.same) AS unchanged "
    "FROM pairs p LEFT JOIN b ON b.file_id = p.file_id AND b.rf = p.replaces_file_id GROUP BY 1, 2"
)
