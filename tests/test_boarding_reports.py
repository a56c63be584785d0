"""Jobs over files of any header, on records made up for the tests and against plain Python."""

import csv
import io

from pyspark.sql import functions as F

from quayside.plans import boarding_reports as br
from quayside.plans.workspace import Workspace
from quayside.sources.tables import read_table


def _lines(spark, files):
    rows = [(i, 1, n, line) for i, text in files.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_id bigint, voyage_id bigint, line_no int, line string")


def test_table_takes_its_columns_from_the_headers(spark):
    ws = Workspace(spark, "named")
    ws.ensure_namespace()
    lines = _lines(spark, {1: ["a,b", '1,""', "", '"x\ny, z"', "3,4,5"], 2: ["b,c,a", ",7, 8 "], 3: ["a"]}).drop("voyage_id")
    for _ in range(2):
        br.load_headed_lines(lines, ws.table("t"))
    table = spark.table(ws.table("t"))
    assert set(table.columns) == {"file_id", "a", "b", "c"}
    got = sorted((tuple(r) for r in table.select("file_id", "a", "b", "c").collect()), key=str)
    assert got == sorted([(1, "1", "", None), (1, "x\ny, z", None, None), (1, "3", "4", None), (2, " 8 ", None, "7")], key=str)


def test_identity_conflicts(spark):
    rows = [(1, " 7", "Ann  Lee", "f"), (1, "7", "ann\tlee ", "F"), (1, "7", "Ann Leé", None), (1, "8", "B", "m"), (1, "8", " ", "f"), (1, "9", "C", "m"), (1, " ", "D", "m")]
    found = br.identity_conflicts(spark.createDataFrame(rows, "voyage_id bigint, PassengerId string, Name string, Sex string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "7", ["ann lee", "ann leé"], ["f"], 3), (1, "8", ["b"], ["f", "m"], 2)]


def test_one_sided_passengers(spark):
    listed = spark.createDataFrame([(1, "1", "A"), (1, "2", "B"), (2, "1", "C")], "voyage_id bigint, PassengerId string, Name string")
    desk = spark.createDataFrame([(5, 1, 2, " 1 ", "A"), (5, 1, 3, "3", "X"), (6, 1, 2, "3", "Y"), (6, 2, 2, "", "Z")], "file_id bigint, voyage_id bigint, line_no int, PassengerId string, Name string")
    assert sorted(tuple(r) for r in br.one_sided_passengers(listed, desk).collect()) == [(1, "2", "not_boarded", "B"), (1, "3", "not_listed", "Y")]


def test_repaired_rosters_match_plain_python(spark, sf001):
    got = {(r["file_id"], r["line_no"]): tuple(r)[2:] for r in br.roster_comma_file_repair(spark, sf001).collect()}
    files = {}
    for table in ("roster_lines", "staff_lines"):
        for r in read_table(spark, sf001, table).collect():
            files.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    want = {}
    for file, lines in files.items():
        heads = [h.lower() for h in next(csv.reader(io.StringIO(dict(lines)[1])), [])]
        if all(heads.count(n) == 1 for n in ("id", "name", "age")):
            for n, line in lines:
                if n > 1 and line.strip():
                    row = dict(zip(heads, next(csv.reader(io.StringIO(line)))))
                    want[file, n] = None if row.get("name") == "\\N" else row.get("name")
    assert want and {k: v[1] for k, v in got.items()} == want


def test_list_completeness(spark):
    at = lambda n: F.timestamp_seconds(F.lit(n))
    records = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 1, " a"), (2, 1, "c"), (9, 1, "unlisted file")], "file_id bigint, voyage_id bigint, PassengerId string")
    files = spark.createDataFrame([(1, 10), (2, 20)], "file_id bigint, s int").select("file_id", F.timestamp_seconds("s").alias("landed_at"))
    voyages = spark.range(1, 3).select(F.col("id").alias("voyage_id"), at(15).alias("departed_at"), F.when(F.col("id") == 1, at(20)).alias("arrived_at"))
    rows = {r["voyage_id"]: tuple(r)[1:5] for r in br.list_completeness(records, files, voyages).collect()}
    assert rows == {1: (3, 2, 3, 2 / 3), 2: (0, 0, None, None)}


def test_whole_jobs_run(spark, odd, sf001):
    for base in (odd, sf001):
        for job in (br.csv_files_to_named_table, br.passenger_identity_conflicts, br.boarding_exceptions, br.manifest_completeness_at_departure):
            assert job(spark, base).count() > 0


def test_separator_and_names_that_differ_by_case(spark):
    ws = Workspace(spark, "separated")
    ws.ensure_namespace()
    lines = _lines(spark, {1: ["Name;name;file_id", '"a;b";2,5;x'], 2: ["name;NAME_2;Name", "c;d;e"]}).drop("voyage_id")
    br.load_headed_lines(lines, ws.table("t"), sep=";")
    got = [r.asDict() for r in spark.table(ws.table("t")).orderBy("file_id").collect()]
    assert [sorted(map(str, r.values())) for r in got] == [sorted(["1", "a;b", "2,5", "x", "None"]), sorted(["2", "c", "d", "e", "None"])]
    assert len({c.lower() for c in got[0]}) == 5 and {"file_id", "file_id_2"} <= set(got[0])
