"""The cast rules on hand-built text, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from quayside.functions.casts import legacy_int, lenient_double, roster_int, strict_int
from quayside.functions.labels import AGE_BOUNDS, AGE_LABELS, bucketize, cabin_deck, surname, title
from quayside.plans.passenger_reports import age_bins, family_size

DOUBLES = [
    ("34", 34.0), (" 34 ", 34.0), ("34.0", 34.0), (".5", 0.5), ("1.", 1.0), ("1e2", 100.0),
    ("-1", -1.0), ("+2.5E-1", 0.25), ("NaN", "nan"), (" NaN ", "nan"), ("nan", None), ("Infinity", None),
    ("", None), ("7,25", None), ("n/a", None), ("?", None), ("unknown", None), ("３４", None),
    ("\t34", None), ("1e", None), ("--1", None), (None, None),
]


def test_lenient_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in DOUBLES], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    for (text, want), value in zip(DOUBLES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


LEGACY = [
    ("1", 1), (" 1", 1), ("1.0", 1), ("1.9", 1), ("-1.9", -1), (".5", 0), ("-.5", 0), ("+7", 7),
    ("007", 7), ("2147483647", 2147483647), ("2147483648", None), ("1e2", None), ("yes", None),
    ("", None), (" ", None), (None, None), ("1.2.3", None), ("１", None),
]


def test_legacy_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in LEGACY], "t string")
    got = [r[0] for r in df.select(legacy_int("t")).collect()]
    assert got == [w for _, w in LEGACY]


def test_strict_int_rejects_fractions_and_keeps_trimmed_digits(spark):
    cases = [(" 41 ", 41), ("41.0", None), ("-3", -3), ("", None), ("x", None), ("99999999999", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(strict_int("t")).collect()] == [w for _, w in cases]


def test_roster_int_is_not_trimmed(spark):
    cases = [("41", 41), (" 41 ", None), ("41.9", 41), ("x", None), ("", None), ("\\N", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(roster_int("t")).collect()] == [w for _, w in cases]


def test_age_bucket_edges(spark):
    ages = [(-1.0, "Child"), (0.0, "Child"), (17.99, "Child"), (18.0, "Adult"), (59.9, "Adult"),
            (60.0, "Senior"), (100.0, "Senior"), (float("nan"), "Senior")]
    df = spark.createDataFrame([(a,) for a, _ in ages], "a double")
    got = [r[0] for r in df.select(bucketize(F.col("a"), AGE_BOUNDS, AGE_LABELS)).collect()]
    assert got == [w for _, w in ages]


def test_bucketize_needs_one_more_label():
    with pytest.raises(ValueError):
        bucketize(F.col("a"), [1.0, 2.0], ["x", "y"])


def test_name_labels(spark):
    rows = [
        ("Doe, Mr. John",), ("  Roe, the Countess. of X  ",), ("NoComma Mr. X",), ("Doe,Mr. X",),
        ("Doe, Mrs",), (None,), ("Smith, Miss. Ann (Jo) \"Nick\"",),
    ]
    df = spark.createDataFrame(rows, "n string")
    got = [tuple(r) for r in df.select(title("n"), surname("n")).collect()]
    assert got == [
        ("Mr", "Doe"), ("the Countess", "Roe"), (None, None), (None, "Doe"), (None, "Doe"), (None, None),
        ("Miss", "Smith"),
    ]


def test_cabin_deck(spark):
    df = spark.createDataFrame([(" c23 C25",), ("",), ("  ",), (None,), ("B5",)], "c string")
    assert [r[0] for r in df.select(cabin_deck("c")).collect()] == ["C", None, None, None, "B"]


def test_line_ends_and_huge_numbers(spark):
    df = spark.createDataFrame([("34\n",)], "t string")
    assert df.select(lenient_double("t"), legacy_int("t"), strict_int("t")).first() == (None, None, None)
    big = spark.createDataFrame([("2147483647", "1", 1e30)], "SibSp string, Parch string, Age double")
    assert big.select(family_size()).first()[0] is None
    assert [tuple(r) for r in age_bins(big).collect()] == [(None, 1)]
