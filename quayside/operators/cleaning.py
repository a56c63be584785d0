"""The passenger cleaning transform and its single steps.

Three casts, the known-age filter and the age bucket: twelve raw columns in,
thirteen out. All steps are narrow projections and one filter, so the whole
transform stays in one generated stage with no shuffle.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS
from quayside.functions.casts import legacy_int, lenient_double
from quayside.functions.labels import AGE_BOUNDS, AGE_LABELS, bucketize

CLEAN_COLUMNS = MANIFEST_COLUMNS + ["AgeGroup"]


def with_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append new ones, in one projection."""
    return df.withColumns(dict(exprs))


def drop_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL. NaN is a value and stays."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def typed_passengers(records: DataFrame) -> DataFrame:
    """Cast Age and Fare to double and Survived to int; nothing is dropped."""
    return with_columns(
        records,
        {
            "Age": lenient_double("Age"),
            "Fare": lenient_double("Fare"),
            "Survived": legacy_int("Survived"),
        },
    )


def clean_passengers(records: DataFrame, *, keep: Iterable[str] = ()) -> DataFrame:
    """The cleaning transform: casts, drop unknown ages, add the age group.

    Output columns are the twelve manifest columns plus ``AgeGroup`` in the
    standard order, preceded by any ``keep`` columns (e.g. file_id, line_no).
    """
    typed = drop_nulls(typed_passengers(records), ["Age"])
    labelled = with_columns(typed, {"AgeGroup": bucketize(F.col("Age"), AGE_BOUNDS, AGE_LABELS)})
    return labelled.select(*keep, *CLEAN_COLUMNS)


# --- the same results stated in DuckDB SQL, used by the tests ----------------------
# The cleaning rules restated in DuckDB SQL, used to test the Spark transform.


def duckdb_lenient_double(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def duckdb_legacy_int(x: str, trim: bool = True) -> str:
    t = f"trim({x}, ' ')" if trim else x
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


def duckdb_strict_int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def duckdb_clean_sql(records_sql: str) -> str:
    """Clean rows (with file_id, voyage_id, line_no) from a records query."""
    return (
        "SELECT file_id, voyage_id, line_no, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, "
        "Ticket, Fare, Cabin, Embarked, "
        "CASE WHEN Age < 18 THEN 'Child' WHEN Age < 60 THEN 'Adult' ELSE 'Senior' END AS AgeGroup "
        "FROM (SELECT file_id, voyage_id, line_no, PassengerId, "
        f"{duckdb_legacy_int('Survived')} AS Survived, Pclass, Name, Sex, "
        f"{duckdb_lenient_double('Age')} AS Age, SibSp, Parch, Ticket, "
        f"{duckdb_lenient_double('Fare')} AS Fare, Cabin, Embarked FROM ({records_sql})) "
        "WHERE Age IS NOT NULL"
    )
