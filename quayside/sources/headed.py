"""Landed CSV lines read by whatever names their own file's header gives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csvtext import most_fields, with_csv_fields

#: A field put behind every record, which shows how many fields it has.
END_MARK = "\u0002"


def headed_records(lines: DataFrame, keep: tuple[str, ...] = (), sep: str = ",") -> DataFrame:
    """``(file_id, line_no, *keep, names, fields, n_fields)`` for every record behind line 1.

    ``names`` are those of the file's header and ``fields`` the record's values at
    the same places. Blank lines give no row, and neither do files without a header.
    """
    width = lines.where("line_no = 1").agg(most_fields("line", sep)).first()[0] or 1
    marked = lines.where(F.col("line").rlike(r"\S")).withColumn("line", F.concat("line", F.lit(sep + END_MARK)))
    parsed = with_csv_fields(marked.select("file_id", "line_no", *keep, "line"), "line", width + 1, sep=sep)
    end = F.array_position("fields", END_MARK).cast("int")
    parsed = parsed.withColumn("n_fields", F.when(end > 0, end - 1).otherwise(width + 1))
    parsed = parsed.withColumn("fields", F.slice("fields", F.lit(1), F.col("n_fields"))).drop("bad_shape")
    heads = parsed.where("line_no = 1").select("file_id", F.transform("fields", lambda x: F.coalesce(x, F.lit(""))).alias("names"))
    return parsed.where("line_no > 1").join(heads.dropDuplicates(["file_id"]), "file_id")


def value_of(name: str, names: str | Column = "names") -> Column:
    """A record's value under a header name; null where the file or the record lacks it."""
    place = F.array_position(names, name).cast("int")
    return F.when(place > 0, F.get("fields", place - 1))
