"""Splitting landed lines into records, and the staged-file readers."""

from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS, STANDARD_HEADER
from quayside.functions.csvtext import with_csv_fields
from quayside.sources.landing import (
    few_listing_tasks,
    read_csv,
    read_manifest_csv,
    read_staged_manifests,
    stage_csv,
    stage_manifest_files,
)
from quayside.sources.manifests import manifest_records, nonstandard_headers


def test_fields_quoting_nulls_and_shape(spark):
    # Made-up records exercising RFC 4180 quoting and odd shapes.
    lines = [
        '1,"Doe, J ""Jo""",x',
        '2,"",',
        ",0,3",
        'a,"x\ny",z',
        "1,2,3,4",
        " a , b ,c",
        "",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = {r["i"]: (r["fields"], r["bad_shape"]) for r in with_csv_fields(df, "line", 3).collect()}
    assert got[0] == (["1", 'Doe, J "Jo"', "x"], False)
    assert got[1] == (["2", "", None], False)
    assert got[2] == ([None, "0", "3"], False)
    assert got[3] == (["a", "x\ny", "z"], False)
    assert got[4][1] is True and got[4][0] == ["1", "2", "3"]
    assert got[5] == ([" a ", " b ", "c"], False)
    assert got[6][0] == [None, None, None]


def _manifest_lines(spark):
    reordered = ",".join(reversed(MANIFEST_COLUMNS))
    row = ["7", "1", "2", '"Doe, Mr. J"', "male", "30", "0", "0", "T1", "8.5", "", "S"]
    rows = [
        (1, 10, 1, STANDARD_HEADER),
        (1, 10, 2, ",".join(row)),
        (1, 10, 3, ",".join(row)),
        (2, 10, 1, reordered),
        (2, 10, 2, ",".join(reversed(row))),
        (3, 11, 1, STANDARD_HEADER),
        (3, 11, 2, '8,0,3,"Line\nBreak, Mr. Q",male,,1,0,T2,NaN,"",'),
    ]
    return spark.createDataFrame(rows, "file_id bigint, voyage_id bigint, line_no int, line string")


def test_records_follow_each_files_header(spark):
    lines = _manifest_lines(spark)
    recs = {(r["file_id"], r["line_no"]): r for r in manifest_records(lines).collect()}
    assert len(recs) == 4
    assert recs[(2, 2)]["Name"] == "Doe, Mr. J" and recs[(2, 2)]["PassengerId"] == "7"
    assert recs[(1, 2)].asDict() | {"file_id": 2, "line_no": 2} == recs[(2, 2)].asDict()
    odd = recs[(3, 2)]
    assert odd["Name"] == "Line\nBreak, Mr. Q" and odd["Age"] is None and odd["Cabin"] == "" and odd["Embarked"] is None


def test_only_listed_files_are_kept(spark):
    lines = _manifest_lines(spark)
    files = spark.createDataFrame([(1,), (3,)], "file_id bigint")
    assert sorted({r["file_id"] for r in manifest_records(lines, files).collect()}) == [1, 3]


def test_staged_files_read_back_as_the_lines_say(spark, scratch):
    lines = _manifest_lines(spark)
    landing = f"{scratch}/landing"
    stage_manifest_files(lines, landing, chunk_lines=1)
    staged = read_staged_manifests(spark, landing, nonstandard_headers(lines))
    direct = manifest_records(lines).drop("voyage_id", "line_no")
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    own = read_manifest_csv(spark, [landing], base_path=landing).drop("header", "chunk")
    assert sorted(map(tuple, own.select(staged.columns).collect()), key=str) == sorted(
        map(tuple, staged.collect()), key=str
    )


def test_listed_read_skips_other_files(spark, scratch):
    lines = _manifest_lines(spark)
    landing = f"{scratch}/landing"
    stage_manifest_files(lines, landing)
    staged = read_staged_manifests(spark, landing, nonstandard_headers(lines), spark.createDataFrame([(2,)], "file_id bigint"))
    assert [r["file_id"] for r in staged.collect()] == [2]


def test_stage_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up text with quotes, commas, padding and a line break.
    rows = [("a", ' x, "y" ', 1.5), ("b", "", None), ("c", None, float("nan")), ("d", "two\nlines", -0.0)]
    df = spark.createDataFrame(rows, "k string, t string, v double")
    stage_csv(df, f"{scratch}/out")
    stage_csv(df.where("k = 'a'"), f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", "k string, t string, v double")
    assert [tuple(r) for r in back.collect()] == [("a", ' x, "y" ', 1.5)]
    stage_csv(df, f"{scratch}/out")
    got = {r["k"]: r for r in read_csv(spark, f"{scratch}/out", "k string, t string, v double").collect()}
    assert got["b"]["t"] == "" and got["c"]["t"] is None and got["d"]["t"] == "two\nlines"
    assert got["c"]["v"] != got["c"]["v"]


def test_staged_records_are_not_shuffled_to_find_their_headers(spark, tmp_path):
    # Made up: two files, with joins set as for tables too large to broadcast.
    lines = spark.createDataFrame([(f, n, t) for f in (1, 2) for n, t in ((1, STANDARD_HEADER), (2, "1,0,3,A,male,30,0,0,T,8,,S"))], "file_id long, line_no int, line string")
    landing, before = str(tmp_path / "landing"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    stage_manifest_files(lines, landing)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = read_staged_manifests(spark, landing, nonstandard_headers(lines), lines.select("file_id"))
        plan = staged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert staged.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_listing_tasks_are_few_only_while_reads_are_set_up(spark):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(setting)) <= 64
    assert spark.conf.get(setting) == before
