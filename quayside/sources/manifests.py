"""Manifest records parsed straight from the landed line table.

``manifest_lines`` holds every landed manifest file as (file_id, line_no, line)
rows; line 1 of a file is its header. A record is a data line (line_no > 1)
split as RFC 4180 CSV, with each value put under the column its file's header
names. Most files use the standard header order, so only files with another
header need a lookup: those few rows form a per-file table that is joined to
the lines by ``file_id``, and every other line keeps the standard positions. The
widest header sets how many fields are read, so further columns do no harm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import MANIFEST_COLUMNS, STANDARD_HEADER
from quayside.functions.csvtext import field_at, given_names, most_fields, with_csv_fields
from quayside.operators.partitioning import deal_for_parsing


def _standard_positions() -> F.Column:
    return F.array(*[F.lit(i + 1) for i in range(len(MANIFEST_COLUMNS))])


def header_width(lines: DataFrame) -> int:
    """Most fields that any file's header can have, and twelve at least (one small aggregate)."""
    heads = lines.where((F.col("line_no") == 1) & (F.col("line") != STANDARD_HEADER))
    return max(len(MANIFEST_COLUMNS), heads.agg(most_fields("line")).first()[0] or 0)


def _positions(names: F.Column) -> F.Column:
    """For each standard column, its 1-based position in an array of names (0 if absent)."""
    return F.array(*[F.array_position(names, c).cast("int") for c in MANIFEST_COLUMNS])


def header_lines(lines: DataFrame, *, nonstandard_only: bool = True, width: int | None = None) -> DataFrame:
    """(file_id, line, names) of each file's header (line 1), parsed as CSV."""
    heads = lines.where(F.col("line_no") == 1)
    if nonstandard_only:
        heads = heads.where(F.col("line") != STANDARD_HEADER)
    parsed = with_csv_fields(heads.select("file_id", "line"), "line", width or header_width(lines), keep=["file_id", "line"])
    return parsed.select("file_id", "line", given_names("fields").alias("names"))


def nonstandard_headers(lines: DataFrame, width: int | None = None) -> DataFrame:
    """(file_id, positions) of the files whose header differs from the standard one."""
    return (
        header_lines(lines, width=width)
        .select("file_id", _positions(F.col("names")).alias("positions"))
        .dropDuplicates(["file_id"])
    )


def manifest_records(
    lines: DataFrame,
    files: DataFrame | None = None,
    *,
    keep_fields: bool = False,
) -> DataFrame:
    """Parse manifest lines into records with the twelve raw string columns.

    Output: file_id, voyage_id, line_no, then the twelve manifest columns as
    nullable strings (values exactly as written, after unquoting). With
    ``files`` given, only files listed there are kept. ``keep_fields`` also
    returns ``bad_shape``: the record does not have exactly twelve fields.
    """
    width = header_width(lines)
    headers = nonstandard_headers(lines, width)
    data = deal_for_parsing(lines).where(F.col("line_no") > 1)
    if files is not None:
        per_file = files.select("file_id").dropDuplicates(["file_id"]).join(
            headers, "file_id", "left"
        )
        data = data.join(per_file, "file_id", "inner")
    else:
        data = data.join(headers, "file_id", "left")
    data = data.select(
        "file_id",
        "voyage_id",
        "line_no",
        "line",
        F.coalesce(F.col("positions"), _standard_positions()).alias("positions"),
    )
    parsed = with_csv_fields(data, "line", len(MANIFEST_COLUMNS) if keep_fields else width)
    cols = [
        field_at(F.col("fields"), F.col("positions")[i]).alias(name)
        for i, name in enumerate(MANIFEST_COLUMNS)
    ]
    extra = [F.col("bad_shape")] if keep_fields else []
    return parsed.select("file_id", "voyage_id", "line_no", *cols, *extra)


# --- the same results stated in DuckDB SQL, used by the tests ----------------------
# The same records stated independently in DuckDB SQL, used to test the Spark
# plan: fields are cut with a regular expression instead of the CSV parser.


def duckdb_csv_fields(expr: str) -> str:
    """DuckDB expression: the unquoted fields of a CSV record (unquoted empty NULL, \"\" empty)."""
    return (
        "list_transform(regexp_extract_all(',' || " + expr + ", ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
        "lambda f: CASE WHEN f = '' THEN NULL "
        "WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )


MANIFEST_RECORDS_SQL = (
    "SELECT d.file_id, d.voyage_id, d.line_no, "
    + ", ".join(f"d.fields[list_position(h.names, '{c}')] AS {c}" for c in MANIFEST_COLUMNS)
    + " FROM (SELECT file_id, voyage_id, line_no, "
    + duckdb_csv_fields("line")
    + " AS fields FROM manifest_lines WHERE line_no > 1) d"
    + " LEFT JOIN (SELECT file_id, "
    + duckdb_csv_fields("line")
    + " AS names FROM manifest_lines WHERE line_no = 1) h ON h.file_id = d.file_id"
)

LISTED_RECORDS_SQL = f"SELECT * FROM ({MANIFEST_RECORDS_SQL}) WHERE file_id IN (SELECT file_id FROM manifest_files)"
