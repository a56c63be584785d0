"""Plan shape: filters reach the scan, cleaning needs no shuffle, no Python runs per row."""

from pyspark.sql import functions as F

from quayside.operators.cleaning import clean_passengers
from quayside.plans import passenger_reports as pr
from quayside.plans import voyage_reports as vr
from quayside.sources.manifests import manifest_records
from quayside.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_without_shuffle(spark):
    rows = spark.createDataFrame(
        [(str(i), "1", "1", "N", "male", "30", "0", "0", "T", "1.0", None, "S") for i in range(3)],
        ", ".join(f"{c} string" for c in
                  ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]),
    )
    plan = _plan(clean_passengers(rows))
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_record_scan_pushes_the_line_filter_and_prunes_columns(spark, sf001):
    plan = _plan(manifest_records(read_table(spark, sf001, "manifest_lines")).select("Age"))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)" in plan
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in plan


def test_no_python_evaluation_in_reports(spark, sf001):
    for fn in [pr.survival_rate_by_class_sex, pr.top_fares_per_class, pr.voyage_manifest_summary,
               vr.voyage_overbooking, vr.ticket_group_sizes]:
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(pr.top_fares_per_class(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2


def test_small_lookups_are_broadcast_after_a_size_check(spark, sf001):
    plan = _plan(pr.survival_rate_by_class_sex(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
