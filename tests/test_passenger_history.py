"""The history agrees with the current passenger table at every moment."""

from datetime import datetime

from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS
from quayside.plans import passenger_history as ph
from quayside.plans.passenger_etl import manifest_inputs
from quayside.plans.voyage_reports import current_passengers, merge_into_versions, merge_versions
from quayside.plans.workspace import Workspace
from quayside.sources.manifests import manifest_records
from tests.row_bags import bag_difference

COLUMNS = ["voyage_id", *MANIFEST_COLUMNS]


def test_periods_follow_files_made_up_for_the_test(spark):
    day = lambda n: datetime(2024, 1, n)
    inventory = [(1, day(1), None), (2, day(2), None), (3, day(3), 2), (4, day(5), None), (5, day(6), 4), (6, day(7), None), (7, day(7), 6)]
    files = spark.createDataFrame(inventory, "file_id bigint, landed_at timestamp, replaces_file_id bigint")
    named = [(1, "7", "A"), (1, "8", "B"), (2, "7", "C"), (3, "9", "D"), (4, "7", "A"), (4, "10", "E"), (5, "10", None), (6, "8", "never")]
    rows = spark.createDataFrame([(f, 1, 2, p, n) for f, p, n in named], "file_id bigint, voyage_id bigint, line_no int, PassengerId string, Name string")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in MANIFEST_COLUMNS if c not in ("PassengerId", "Name")})
    want = {
        ("7", "A", day(1), day(2)), ("7", "C", day(2), day(3)), ("7", "A", day(3), None), ("8", "B", day(1), None),
        ("9", "D", day(3), None), ("10", "E", day(5), day(6)), ("10", None, day(6), None),
    }
    for batches in ([[1, 2, 3, 4, 5, 6, 7]], [[1, 2], [3, 4], [3, 4], [5], [6, 7], [6, 7]]):
        ws = Workspace(spark, "history")
        ws.ensure_namespace()
        for batch in batches:
            new = F.col("file_id").isin(batch)
            ph.merge_history(rows.where(new), files.where(new), files.where(F.col("file_id") <= max(batch)), ws.table("v"), ws.table("h"))
        found = [tuple(r) for r in spark.table(ws.table("h")).select("PassengerId", "Name", "valid_from", "valid_to").collect()]
        assert len(found) == len(want) and set(found) == want


def test_history_holds_the_current_table_of_any_moment(spark, sf001):
    lines, files = manifest_inputs(spark, sf001)
    history = ph.passenger_history(spark, sf001)
    versions = merge_versions(None, manifest_records(lines))
    for moment in files.agg(F.percentile_approx("landed_at", [0.2, 0.7, 1.0])).first()[0]:
        then = history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        want = current_passengers(versions, files.where(F.col("landed_at") <= F.lit(moment)))
        extra, missing = bag_difference([tuple(r) for r in then.select(COLUMNS).collect()], [tuple(r) for r in want.select(COLUMNS).collect()])
        assert not extra and not missing


def test_a_batch_rewrites_only_the_days_its_files_landed_on(spark):
    days = {1: datetime(2024, 1, 1), 2: datetime(2024, 1, 2), 3: datetime(2024, 1, 2), 4: None}
    files = spark.createDataFrame(list(days.items()), "file_id bigint, landed_at timestamp")
    rows = spark.createDataFrame([(f, None if f == 3 else 1, n, "7", f"{f}.{n}") for f in days for n in (2, 3)],
                                 "file_id bigint, voyage_id bigint, line_no int, PassengerId string, Name string")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in MANIFEST_COLUMNS if c not in ("PassengerId", "Name")})
    ws = Workspace(spark, "versions")
    ws.ensure_namespace()
    written = {}
    for batch in ([1, 2], [3], [3], [4], [4]):
        new = F.col("file_id").isin(batch)
        merge_into_versions(rows.where(new), files.where(new), files, ws.table("v"))
        table = spark.table(ws.table("v"))
        now = {r[0]: r[1] for r in table.select("file_id", "_metadata.file_path").collect()}
        assert now[1] == written.setdefault(1, now[1])
    assert sorted((r["file_id"], r["Name"]) for r in table.collect()) == [(f, f"{f}.3") for f in days]
