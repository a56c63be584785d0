"""Streaming over the landing folder: files landing in waves, restarts, replays."""

from pyspark.sql import functions as F

from quayside import STANDARD_HEADER
from quayside.sources.bundles import stage_manifest_bundles
from quayside.sources.landing import LISTING_SETTING, LISTING_TASKS, read_manifest_csv, stage_text_files
from quayside.streaming.berth_alerts import berth_alerts, start_berth_alerts
from quayside.streaming.hourly_counts import STATE_PARTITIONS, current_hourly_counts, start_hourly_counts
from quayside.streaming.landing_stream import (
    clean_ingest_writer,
    raw_records_writer,
    read_ingested_passengers,
    session_with,
    start_landing_stream,
)
from quayside.plans.workspace import Workspace

REORDERED = "Name,PassengerId,Survived,Pclass,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def _lines(spark, file_id, header, rows):
    data = [(file_id, 1, 1, header)] + [(file_id, 1, i + 2, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "file_id bigint, voyage_id bigint, line_no int, line string")


def _waves(spark):
    # Made-up manifest files: the second lists its columns in another order.
    first = _lines(spark, 1, STANDARD_HEADER, ['1,1,1,"A, Mrs. B",female,30,0,0,T1,10.5,,S', '2,0,3,"C, Mr. D",male,,0,0,T2,7,,Q'])
    second = _lines(spark, 2, REORDERED, ['"E, Miss. F",3,1,2,female,12,1,1,T3,20,,C'])
    third = _lines(spark, 3, STANDARD_HEADER, ['4,0,2,"G, Mr. H",male,61,0,0,T4,NaN,C5,S', '4,0,2,"G, Mr. H",male,61,0,0,T4,NaN,C5,S'])
    return [first, second, third]


def test_ingest_lands_every_file_once_across_restarts(spark):
    ws = Workspace(spark, "stream_test")
    landing, table, ckpt = ws.path("landing"), ws.path("table"), ws.path("ckpt")
    for wave in _waves(spark):
        stage_text_files(wave, landing, header=True, mode="append")
        start_landing_stream(spark, landing, ckpt, clean_ingest_writer(table), max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new landed changes nothing.
    start_landing_stream(spark, landing, ckpt, clean_ingest_writer(table)).awaitTermination()
    got = sorted((r["PassengerId"], r["Name"], r["Pclass"], r["AgeGroup"]) for r in read_ingested_passengers(spark, table).collect())
    assert got == [
        ("1", "A, Mrs. B", "1", "Adult"),
        ("3", "E, Miss. F", "2", "Child"),
        ("4", "G, Mr. H", "2", "Senior"),
        ("4", "G, Mr. H", "2", "Senior"),
    ]


def test_replayed_batch_overwrites_its_own_output(spark):
    ws = Workspace(spark, "stream_replay")
    table = ws.path("table")
    writer = clean_ingest_writer(table)
    batch = spark.createDataFrame(
        [(1, "1", "1", "1", "A, Mr. B", "male", "30", "0", "0", "T", "1", None, "S")],
        "file_id bigint, PassengerId string, Survived string, Pclass string, Name string, Sex string, Age string, "
        "SibSp string, Parch string, Ticket string, Fare string, Cabin string, Embarked string",
    )
    writer(batch, 0)
    writer(batch, 0)
    assert read_ingested_passengers(spark, table).count() == 1


def test_hourly_counts_equal_the_batch_count(spark):
    ws = Workspace(spark, "stream_hourly_test")
    landing, bronze, updates = ws.path("landing"), ws.path("bronze"), ws.path("updates")
    files = spark.createDataFrame(
        [(1, "2024-01-01 10:05:00"), (2, "2024-01-01 10:55:00"), (3, "2024-01-03 08:00:00")], "file_id bigint, landed_at string"
    ).withColumn("landed_at", F.to_timestamp("landed_at"))
    for wave in _waves(spark):
        stage_text_files(wave, landing, header=True, mode="append")
        start_landing_stream(spark, landing, ws.path("ck1"), raw_records_writer(bronze)).awaitTermination()
        start_hourly_counts(spark, bronze, files, updates, ws.path("ck2")).awaitTermination()
    got = sorted((str(r["window_start"]), r["Pclass"], r["records"]) for r in current_hourly_counts(spark, updates).collect())
    assert got == [
        ("2024-01-01 10:00:00", "1", 1),
        ("2024-01-01 10:00:00", "2", 1),
        ("2024-01-01 10:00:00", "3", 1),
        ("2024-01-03 08:00:00", "2", 2),
    ]
    # Each wave takes a single batch.
    assert {f.split("/batch_id=")[1].split("/")[0] for f in spark.read.parquet(updates).inputFiles()} == {"0", "1", "2"}


def test_hourly_counts_keep_their_state_in_few_partitions(spark):
    ws = Workspace(spark, "few_states")
    files = spark.createDataFrame([(1, "2024-01-01 10:05:00")], "file_id bigint, at string").select("file_id", F.to_timestamp("at").alias("landed_at"))
    stage_text_files(_waves(spark)[0], ws.path("landing"), header=True)
    start_landing_stream(spark, ws.path("landing"), ws.path("ck1"), raw_records_writer(ws.path("bronze"))).awaitTermination()
    many = session_with(spark, {"spark.sql.shuffle.partitions": "40"})
    start_hourly_counts(many, ws.path("bronze"), files, ws.path("updates"), ws.path("ck2")).awaitTermination()
    states = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(ws.path("ck2", "state", "0"))
    found = {r["path"].split("/state/0/")[1].split("/")[0] for r in states.select("path").collect()} - {"_metadata"}
    assert len(found) == STATE_PARTITIONS


def test_streams_read_bundles_like_single_files(spark):
    ws = Workspace(spark, "bundle_stream")
    for wave in _waves(spark):
        stage_manifest_bundles(wave.union(wave.withColumn("file_id", F.col("file_id") + 10)), ws.path("landing"), mode="append")
        start_landing_stream(spark, ws.path("landing"), ws.path("ckpt"), raw_records_writer(ws.path("raw"))).awaitTermination()
    got = sorted((r["file_id"], r["PassengerId"], r["Name"]) for r in spark.read.parquet(ws.path("raw")).collect())
    one = [(1, "1", "A, Mrs. B"), (1, "2", "C, Mr. D"), (2, "3", "E, Miss. F"), (3, "4", "G, Mr. H"), (3, "4", "G, Mr. H")]
    assert got == one + [(file_id + 10, *rest) for file_id, *rest in one]


def test_replayed_raw_batch_keeps_its_files(spark):
    ws = Workspace(spark, "raw_replay")
    writer = raw_records_writer(ws.path("bronze"))
    batch = spark.range(3).withColumnRenamed("id", "file_id")
    writer(batch, 0)
    before = sorted(spark.read.parquet(ws.path("bronze")).inputFiles())
    writer(batch, 0)
    assert sorted(spark.read.parquet(ws.path("bronze")).inputFiles()) == before


def test_wider_files_with_another_separator_stream_like_in_batch(spark):
    ws = Workspace(spark, "wide_stream")
    landing, table = ws.path("landing"), ws.path("table")
    # Made-up manifest files: one with a further column in front, one without Fare, one in the usual order.
    wide = _lines(spark, 1, "Deck;" + STANDARD_HEADER.replace(",", ";"), ['B;1;1;1;"A; ""Mrs."" B";female;30;0;0;T1;10,5;;S', 'C;2;0;3;C, D;male;40;0;0;T2;7;"";Q'])
    short = _lines(spark, 2, "PassengerId;Name;Age;Embarked", ["3;E;5;C"])
    plain = _lines(spark, 3, STANDARD_HEADER.replace(",", ";"), ["4;0;2;G;male;61;0;0;T4;NaN;C5;S"])
    stage_text_files(wide.union(short).union(plain), landing, header=True)
    start_landing_stream(spark, landing, ws.path("ckpt"), raw_records_writer(table), max_files_per_trigger=2, sep=";").awaitTermination()
    columns = ["file_id", "PassengerId", "Name", "Fare", "Cabin", "Embarked"]
    got = sorted(map(tuple, spark.read.parquet(table).select(columns).collect()), key=lambda r: r[1])
    assert got == [
        (1, "1", 'A; "Mrs." B', "10,5", None, "S"), (1, "2", "C, D", "7", "", "Q"), (2, "3", "E", None, None, "C"), (3, "4", "G", "NaN", "C5", "S")
    ]
    batch = read_manifest_csv(spark, [landing], base_path=landing, sep=";").select(columns)
    assert sorted(map(tuple, batch.collect()), key=lambda r: r[1]) == got


def test_many_small_files_make_one_batch_by_bytes(spark):
    ws = Workspace(spark, "byte_batches")
    for wave in _waves(spark):
        stage_text_files(wave, ws.path("landing"), header=True, mode="append")
    for limit, batches in ((10**6, 1), (1, 3)):
        seen = []
        start_landing_stream(
            spark, ws.path("landing"), ws.path(f"ckpt{limit}"), lambda records, _: seen.append(records.count()), max_bytes_per_trigger=limit
        ).awaitTermination()
        assert sum(seen) == 5 and len(seen) == batches


def test_streams_list_the_landing_folder_in_few_tasks(spark):
    ws = Workspace(spark, "few_tasks")
    stage_text_files(_waves(spark)[0], ws.path("landing"), header=True)
    before, seen = spark.conf.get(LISTING_SETTING), []
    start_landing_stream(
        spark, ws.path("landing"), ws.path("ckpt"), lambda records, _: seen.append(records.sparkSession.conf.get(LISTING_SETTING))
    ).awaitTermination()
    assert [int(n) for n in seen] == [LISTING_TASKS] and spark.conf.get(LISTING_SETTING) == before


def _passengers(spark, file_id, ids):
    return _lines(spark, file_id, "PassengerId,Name", [f"{i},A" for i in ids])


def test_berth_alerts_do_not_depend_on_the_batches(spark):
    # Made-up files in landing order; file 3 lands at the same time as file 2.
    contents = {1: ["1", " 2 ", "2", ""], 2: ["1", "3"], 3: ["4", "5", "6", "7", "8"], 4: ["9", "10", "11"], 5: ["1", "2"], 6: ["12"]}
    voyage = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2}
    files = spark.createDataFrame([(f, v, f"2024-01-0{min(f, 2) if f < 4 else f} 10:00:00") for f, v in voyage.items()], "file_id bigint, voyage_id bigint, at string")
    files = files.select("file_id", "voyage_id", F.to_timestamp("at").alias("landed_at"))
    voyages = spark.createDataFrame([(1, 8), (2, 2), (3, 1)], "voyage_id bigint, berths int")
    for waves in ([[1, 2, 3, 4, 5, 6]], [[1], [2], [3, 4], [5, 6]], [[1, 2], [], [3], [4, 5], [6]]):
        ws = Workspace(spark, "alerts")
        for wave in waves:
            for file_id in wave:
                stage_text_files(_passengers(spark, file_id, contents[file_id]), ws.path("landing"), header=True, mode="append")
            start_berth_alerts(spark, ws.path("landing"), files, voyages, ws.path("work")).awaitTermination()
        got = sorted((r["voyage_id"], r["file_id"], r["passengers"], r["berths"]) for r in berth_alerts(spark, ws.path("work")).collect())
        assert got == [(1, 3, 8, 8), (2, 5, 2, 2)]
