"""Small landed files staged in bundles, on manifest files made up for the tests."""

import pytest

from quayside import STANDARD_HEADER
from quayside.plans.workspace import Workspace
from quayside.sources.bundles import FIRST_BUNDLE, stage_manifest_bundles, whole_record
from quayside.sources.landing import read_manifest_csv, stage_manifest_files

OTHER = "Name,PassengerId,Deck"


def _lines(spark, contents):
    rows = [(file_id, n, line) for file_id, lines in contents.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def _records(spark, folder):
    return sorted(map(str, read_manifest_csv(spark, [folder], base_path=folder).drop("chunk").collect()))


@pytest.mark.parametrize("line, whole", [
    ("", True), ("a,b,", True), ('"a ""b"", c",d', True), ('"",1', True), ('1,"two\nlines"', True),
    ('1,"open', False), ('a"b,"open', False), ('"a"b,c', False), ("a\r", False), ('"a" ,b', False), (",".join(['"x"""'] * 20_000), True),
])
def test_whole_records(spark, line, whole):
    assert spark.createDataFrame([(line,)], "line string").select(whole_record("line")).first()[0] is whole


def test_bundles_hold_the_same_records_in_few_files(spark):
    contents = {i: [STANDARD_HEADER, f'{i},1,1,"A ""{i}"", B",female,30,0,0,T,7.5,"",S', "", f"{i}0,1"] for i in range(1, 31)}
    contents |= {i: [OTHER, f'"X, Y",{i},B', f"Z\n,{i}0"] if i == 33 else [OTHER, f'"X, Y",{i},B'] for i in range(31, 36)}
    contents |= {40: [STANDARD_HEADER, '40,1,1,"over', 'two lines",male'], 41: [STANDARD_HEADER, '41,"never closed'], 42: [STANDARD_HEADER], 43: ["PassengerId", "43"]}
    lines, ws = _lines(spark, contents), Workspace(spark, "bundles")
    stage_manifest_files(lines, ws.path("single"))
    stage_manifest_bundles(lines, ws.path("bundled"))
    assert _records(spark, ws.path("bundled")) == _records(spark, ws.path("single"))
    folders = {r[0] for r in spark.read.text(ws.path("bundled")).select("file_id").distinct().collect()}
    assert folders == {FIRST_BUNDLE, FIRST_BUNDLE + 1, 33, 40, 41, 43}


def test_bundles_of_later_files_are_added(spark):
    ws = Workspace(spark, "more_bundles")
    for ids in ((1, 2), (3, 4, 5)):
        stage_manifest_bundles(_lines(spark, {i: ["PassengerId", str(i)] for i in ids}), ws.path("landing"), mode="append")
    got = read_manifest_csv(spark, [ws.path("landing")], base_path=ws.path("landing"))
    assert sorted((r["file_id"], r["PassengerId"], r["header"]) for r in got.collect()) == [(i, str(i), ["PassengerId"]) for i in range(1, 6)]
