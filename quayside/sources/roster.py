"""Staff roster lines read as a lenient tab-delimited text table.

Each roster line is one row, blank lines included. Fields are split on tabs
with no quoting and no header: id, name and age come from fields one to
three, missing fields are NULL and extra ones ignored. ``\\N`` is NULL; an
empty name stays ``''``. Integers are ASCII digits with an optional sign and
fraction (cut off), without spaces, in int range; anything else is NULL. A
comma-delimited line therefore reads as a row with a NULL id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.casts import roster_int

PEOPLE_COLUMNS_DDL = "id int, name string, age int"
# Text marking a NULL field in the tab-delimited roster format.
NULL_MARK = "\\N"


def _field(fields: Column, i: int) -> Column:
    v = F.get(fields, i)
    return F.when(v != F.lit(NULL_MARK), v)


def parse_people(line: Column | str) -> list[Column]:
    """[id, name, age] columns parsed from a raw roster line."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.split(line, "\t", -1)
    return [
        roster_int(_field(fields, 0)).alias("id"),
        _field(fields, 1).alias("name"),
        roster_int(_field(fields, 2)).alias("age"),
    ]


def people_rows(lines: DataFrame, *, keep: tuple[str, ...] = ("file_id", "line_no"), line_col: str = "line") -> DataFrame:
    """Typed people rows from raw roster lines, with provenance columns kept."""
    return lines.select(*keep, *parse_people(line_col))


def is_bad_line(line: Column | str) -> Column:
    """A line that does not give a full people row: blank, not three fields, or NULL id or age."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.split(line, "\t", -1)
    id_, _, age = parse_people(line)
    return (F.trim(line) == "") | (F.size(fields) != 3) | id_.isNull() | age.isNull()


# --- the same results stated in DuckDB SQL, used by the tests ----------------------
# The text-table parse restated in DuckDB SQL, used to test the Spark plan.


def _duckdb_field(i: int) -> str:
    return f"nullif(string_split(line, chr(9))[{i}], '\\N')"


def _duckdb_roster_int(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({x}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({x}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"
    )


PEOPLE_ROWS_SQL = (
    "SELECT file_id, line_no, "
    f"{_duckdb_roster_int(_duckdb_field(1))} AS id, {_duckdb_field(2)} AS name, "
    f"{_duckdb_roster_int(_duckdb_field(3))} AS age FROM roster_lines"
)
