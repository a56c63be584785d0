"""A lasting table that is brought up to date, on small files made up for the tests and against SQL."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quayside import STANDARD_HEADER
from quayside.plans import passenger_catch_up as pc
from quayside.plans.workspace import Workspace
from tests.duckdb_views import duckdb_rows


def _file(spark, file_id, *classes):
    rows = [(file_id, 1, 1, STANDARD_HEADER)] + [(file_id, 1, n, f"{file_id}{n},1,{c},A,female,30,0,0,T,7.5,,S") for n, c in enumerate(classes, 2)]
    return spark.createDataFrame(rows, "file_id bigint, voyage_id bigint, line_no int, line string")


def _rows(spark, table):
    return sorted((r["PassengerId"], r["Pclass"]) for r in spark.table(table).collect())


def test_runs_add_only_new_files_and_recover(spark, monkeypatch):
    ws = Workspace(spark, "catching_up")
    ws.ensure_namespace()
    table, landing = ws.table("t"), ws.path("landing")
    lines = _file(spark, 1, "1", "2").union(_file(spark, 2, "1", "1")).union(_file(spark, 3, "", "3"))
    files = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-02-01"), (3, "2024-03-01"), (4, "2024-01-01")], "file_id bigint, at string")
    files = files.select("file_id", F.to_timestamp("at").alias("landed_at"))
    first = pc.catch_up(lines, files, table, landing, datetime(2024, 1, 15, tzinfo=timezone.utc))
    assert first == 1 and _rows(spark, table) == [("12", "1"), ("13", "2")]

    # A run that writes its rows but fails before its files are recorded.
    loads = pc.loads_table(table)
    with monkeypatch.context() as broken:
        broken.setattr(spark.catalog, "dropTempView", lambda name: 1 / 0, raising=False)
        with pytest.raises(ZeroDivisionError):
            pc.catch_up(lines, files, table, landing)
    assert spark.table(loads).count() == 2
    for _ in range(2):  # the second adds nothing
        pc.catch_up(lines, files, table, landing)
        assert sorted(r["PassengerId"] for r in spark.table(table).collect()) == ["12", "13", "22", "23", "32", "33"]
    assert sorted(r["file_id"] for r in spark.table(loads).collect()) == [1, 2, 3, 4]
    assert [r["count"] for r in pc.first_class_report(spark, table).collect()] == [3]


def test_small_files_are_staged_together(spark):
    ws = Workspace(spark, "small_files")
    ws.ensure_namespace()
    lines = _file(spark, 1, "1")
    lines = lines.crossJoin(spark.range(40)).select((F.col("id") + 1).alias("file_id"), "voyage_id", "line_no", "line")
    files = lines.select("file_id", F.current_timestamp().alias("landed_at")).distinct()
    pc.catch_up(lines, files, ws.table("t"), ws.path("landing"))
    assert spark.table(ws.table("t")).count() == 40
    assert len(spark.read.text(ws.path("landing")).inputFiles()) == 1


def test_yearly_runs_match_sql(spark, sf001):
    got = sorted(map(tuple, pc.passenger_table_catch_up(spark, sf001).collect()))
    assert got == sorted(map(tuple, duckdb_rows(sf001, pc.PASSENGER_TABLE_CATCH_UP_SQL)))
