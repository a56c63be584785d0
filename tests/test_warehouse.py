"""Table management: safe replacement, reruns, positional inserts, creation and drops."""

import os

import pytest
from pyspark.sql import functions as F

from quayside import STANDARD_HEADER
from quayside.plans.passenger_etl import read_listed_manifests, read_passengers, run_passenger_etl
from quayside.plans.roster_jobs import ensure_people_table, ingest_roster, read_people
from quayside.plans.table_jobs import (
    TYPED_DDL,
    declare_external_manifests,
    managed_table_preview,
    passenger_typed_load,
    run_typed_load,
)
from quayside.plans.voyage_reports import current_passengers, merge_versions
from quayside.plans.warehouse import (
    create_table,
    drop_table,
    insert_select,
    partition_summary,
    replace_table,
    table_comment,
    table_exists,
    table_inventory,
)
from quayside.plans.workspace import Workspace
from quayside.sources.landing import read_csv, stage_manifest_files
from quayside.sources.manifests import manifest_records
from quayside.sources.tables import read_table
from tests.row_bags import row_bag


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replace_keeps_old_table_when_the_write_fails(spark):
    ws = Workspace(spark, "replace_fail")
    ws.ensure_namespace()
    name = ws.table("t")
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("k"), "v")
    with pytest.raises(Exception):
        replace_table(bad, name)
    assert _bag(spark.table(name)) == [(1, "a")]


def test_replace_drops_missing_partitions_and_old_schema(spark):
    ws = Workspace(spark, "replace_parts")
    ws.ensure_namespace()
    name = ws.table("t")
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), name)
    df = spark.createDataFrame([("x", "1"), ("y", "2"), ("z", None), ("w", "")], "v string, p string")
    replace_table(df, name, partition_by=["p"])
    replace_table(spark.table(name).where("p <> '2' OR p IS NULL"), name, partition_by=["p"])
    assert spark.table(name).columns == ["v", "p"]
    assert _bag(spark.table(name)) == sorted([("x", "1"), ("z", None), ("w", None)], key=repr)
    assert _bag(partition_summary(spark, name)) == sorted([("1", 1), (None, 2)], key=repr)


def test_etl_rerun_gives_the_same_table(spark, sf001):
    lines, files = read_table(spark, sf001, "manifest_lines"), read_table(spark, sf001, "manifest_files")
    ws = Workspace(spark, "etl_rerun")
    name = run_passenger_etl(spark, lines, files, ws)
    first = row_bag(read_passengers(spark, name).collect())
    run_passenger_etl(spark, lines, files, ws)
    assert row_bag(read_passengers(spark, name).collect()) == first


def test_partition_filter_reads_one_folder(spark, sf001):
    lines, files = read_table(spark, sf001, "manifest_lines"), read_table(spark, sf001, "manifest_files")
    name = run_passenger_etl(spark, lines, files, Workspace(spark, "etl_prune"))
    plan = spark.table(name).where(F.col("Pclass") == "1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Pclass" in plan and "(Pclass#" in plan


def test_insert_select_matches_by_position_after_casting(spark):
    ws = Workspace(spark, "insert")
    ws.ensure_namespace()
    name = ws.table("t")
    create_table(spark, name, "a int, b string, c double")
    insert_select(spark.createDataFrame([("1", "x", "2.5")], "p string, q string, r string"), name)
    insert_select(spark.createDataFrame([(2, "y", 1.0)], "a int, b string, c double"), name)
    assert _bag(spark.table(name)) == [(1, "x", 2.5), (2, "y", 1.0)]
    with pytest.raises(ValueError):
        insert_select(spark.createDataFrame([(1,)], "a int"), name)


def test_create_if_missing_keeps_rows_and_comment(spark, sf001):
    ws = Workspace(spark, "create_twice")
    lines = read_table(spark, sf001, "roster_lines")
    name = ingest_roster(spark, lines, ws)
    before = read_people(spark, name).count()
    ensure_people_table(spark, ws)
    assert read_people(spark, name).count() == before == lines.count()
    assert table_comment(spark, name) == "people_table"


def test_roster_loads_append_and_keep_sources(spark, sf001):
    ws = Workspace(spark, "roster_twice_test")
    lines = read_table(spark, sf001, "roster_lines")
    name = ingest_roster(spark, lines, ws, loads=2)
    assert read_people(spark, name).count() == 2 * lines.count()
    assert os.path.isdir(ws.path("landing", "roster").replace("file:", ""))


def test_dropping_an_external_table_keeps_its_files(spark, sf001):
    ws = Workspace(spark, "external")
    ws.ensure_namespace()
    lines = read_table(spark, sf001, "manifest_lines")
    landing = ws.path("landing", "manifests")
    stage_manifest_files(lines, landing)
    name = ws.table("ext")
    declare_external_manifests(spark, name, landing)
    assert table_exists(spark, name)
    drop_table(spark, name)
    assert not table_exists(spark, name)
    rows = read_csv(spark, landing, ", ".join(f"c{i} string" for i in range(12)), check_header=False)
    assert rows.count() == lines.where("line_no > 1").count()


def test_typed_load_rejects_whole_files(spark):
    # Made-up manifest files: file 2 has one bad integer, file 3 a short record.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    good = '1,0,3,"A, Mr. B",male, 22 ,1,0,T,7.25,,S'
    rows = [(1, 9, 1, header), (1, 9, 2, good), (1, 9, 3, good.replace("1,0,3", "2,1,1")),
            (2, 9, 1, header), (2, 9, 2, good), (2, 9, 3, good.replace(",1,0,T", ",x,0,T")),
            (3, 9, 1, header), (3, 9, 2, "4,1,2")]
    lines = spark.createDataFrame(rows, "file_id bigint, voyage_id bigint, line_no int, line string")
    files = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "c.csv")], "file_id bigint, file_name string")
    name, rejected = run_typed_load(spark, lines, files, Workspace(spark, "typed_test"))
    assert sorted(r["file_id"] for r in rejected.collect()) == [2, 3]
    got = _bag(spark.table(name).select("PassengerId", "Pclass", "Age", "Cabin"))
    assert got == [(1, 3, 22.0, None), (2, 1, 22.0, None)]


def test_typed_load_stops_when_a_listed_file_is_missing(spark):
    lines = spark.createDataFrame([(1, 9, 1, "PassengerId")], "file_id bigint, voyage_id bigint, line_no int, line string")
    files = spark.createDataFrame([(1, "a.csv"), (5, "gone.csv")], "file_id bigint, file_name string")
    with pytest.raises(FileNotFoundError):
        run_typed_load(spark, lines, files, Workspace(spark, "typed_missing"))


def test_inventory_lists_tables_not_views(spark):
    ws = Workspace(spark, "inventory")
    ws.ensure_namespace()
    replace_table(spark.createDataFrame([(None,), (None,)], "x int"), ws.table("nulls"))
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("not_a_table")
    assert _bag(table_inventory(spark, ws.namespace)) == [("nulls", 2)]


def test_listed_files_are_read_with_pruned_folders(spark, sf001):
    lines, files = read_table(spark, sf001, "manifest_lines"), read_table(spark, sf001, "manifest_files")
    landing = Workspace(spark, "listed").path("landing", "manifests")
    stage_manifest_files(lines, landing)
    some = files.where(F.col("office") == "east")
    staged = read_listed_manifests(spark, landing, lines, some)
    assert row_bag(staged.collect()) == row_bag(manifest_records(lines, some).select(staged.columns).collect())
    assert "dynamicpruning" in staged._jdf.queryExecution().executedPlan().toString().lower()


def _headed(spark, files):
    rows = [(i, 1, n, line) for i, text in files.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_id bigint, voyage_id bigint, line_no int, line string")


def test_wide_headers_blank_names_and_files_without_lines(spark):
    # Made-up records. File 1 has a column before the twelve, file 2 a column without a name.
    names, values = STANDARD_HEADER.split(","), '1,1,1,"A, Mrs. B",female,30,0,0,T1,10.5,,S'
    lines = _headed(spark, {
        1: ["Desk," + STANDARD_HEADER, "x," + values],
        2: [",".join([*names[:4], "", *names[4:]]), values.replace('B"', 'B",gone')],
        3: [STANDARD_HEADER, values],
    })
    files = spark.createDataFrame([(1,), (2,), (3,), (4,)], "file_id bigint")
    landing = Workspace(spark, "wide").path("landing", "manifests")
    stage_manifest_files(lines, landing)
    for records in (manifest_records(lines, files), read_listed_manifests(spark, landing, lines, files)):
        got = {r["file_id"]: (r["Name"], r["Sex"], r["Age"], r["Embarked"]) for r in records.collect()}
        assert got == {i: ("A, Mrs. B", "female", "30", "S") for i in (1, 2, 3)}


def test_merging_files_in_any_order_gives_the_full_run(spark):
    # Made-up case: file 3 replaces file 2 and leaves out passenger 7, whose record in file 1 counts again.
    row = '{},1,1,"A, Mrs. B",female,30,0,0,T1,10.5,,S'
    lines = _headed(spark, {f: [STANDARD_HEADER, *(row.format(p) for p in ids)] for f, ids in {1: (7, 8), 2: (7,), 3: (9,)}.items()})
    files = spark.sql("SELECT id AS file_id, timestamp_seconds(id) AS landed_at, if(id = 3, 2L, NULL) AS replaces_file_id FROM range(1, 4)")
    for order in ((1, 2, 3), (3, 2, 1), (2, 1, 2, 3, 3)):
        known = None
        for file in order:
            known = merge_versions(known, manifest_records(lines.where(F.col("file_id") == file)))
        got = {(r["PassengerId"], r["file_id"]) for r in current_passengers(known, files).collect()}
        assert got == {("7", 1), ("8", 1), ("9", 3)}


def test_external_table_has_twelve_typed_columns_and_stops_at_bad_values(spark):
    ws = Workspace(spark, "external")
    ws.ensure_namespace()
    good, bad = '1,1,1,"",female,30,0,0,T1,10.5,,S', '2,1,1,"B",female,old,0,0,T1,10.5,,S'
    for name, rows in (("good", [good]), ("bad", [good, bad])):
        stage_manifest_files(_headed(spark, {1: [STANDARD_HEADER, *rows]}), ws.path(name))
        declare_external_manifests(spark, ws.table(name), ws.path(name))
        create_table(spark, ws.table(f"{name}_copy"), TYPED_DDL)
    assert spark.table(ws.table("good")).columns == STANDARD_HEADER.split(",")
    insert_select(spark.table(ws.table("good")), ws.table("good_copy"))
    copied = spark.table(ws.table("good_copy")).collect()
    assert [(r["PassengerId"], r["Name"], r["Age"], r["Cabin"]) for r in copied] == [(1, "", 30.0, None)]
    with pytest.raises(Exception, match="(?i)malformed|cannot be|failed"):
        insert_select(spark.table(ws.table("bad")), ws.table("bad_copy"))


def test_rejected_files_are_listed_and_preview_shows_loaded_rows(spark, sf001):
    lines = _headed(spark, {1: [STANDARD_HEADER, '1,1,1,"",female,30,0,0,T1,10.5,,S'], 2: [STANDARD_HEADER, "x,1,1,B,f,1,0,0,T,1,,S"]})
    files = spark.createDataFrame([(1, "a.csv"), (2, "b.csv")], "file_id bigint, file_name string")
    name, rejected = run_typed_load(spark, lines, files, Workspace(spark, "typed_reject"))
    assert spark.table(name).count() == 1
    assert [(r["file_id"], r["file_name"]) for r in rejected.collect()] == [(2, "b.csv")]
    preview, loaded = managed_table_preview(spark, sf001).collect(), row_bag(passenger_typed_load(spark, sf001).collect())
    assert len(preview) == min(10, sum(loaded.values())) and not row_bag(preview) - loaded
