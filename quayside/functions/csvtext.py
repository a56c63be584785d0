"""Splitting one RFC 4180 CSV record into its fields with Spark's CSV parser.

A record is the text of one landed line (it may hold a quoted line break).
``from_csv`` parses it with the same parser and options as the CSV file
source: cut at a separator (a comma unless told otherwise), double-quote quoting with doubled quotes inside, no
trimming. ``nullValue`` is a character that never occurs, so an unquoted empty
field is NULL while a quoted empty field (``""``) is ``''``. A record whose
field count differs from the expected width is flagged in ``_corrupt_record``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A null marker that never occurs in text, so "" stays an empty string.
NEVER_NULL = "\u0001"
CSV_PARSE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NEVER_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def positional_names(width: int) -> list[str]:
    return [f"_c{i}" for i in range(width)]


def csv_record(record: Column | str, width: int, sep: str = ",") -> Column:
    """Struct of ``width`` string fields ``_c0``.. plus ``_corrupt_record`` (set on a wrong field count)."""
    record = F.col(record) if isinstance(record, str) else record
    schema = ", ".join(f"{n} string" for n in positional_names(width)) + ", _corrupt_record string"
    return F.from_csv(record, schema, CSV_PARSE_OPTIONS | {"sep": sep})


def with_csv_fields(df: DataFrame, line: str, width: int, *, keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Parse ``line`` once per row into ``fields`` (array of ``width`` strings) and ``bad_shape``.

    The parsed struct is produced by exploding a one-element array, which makes
    it an attribute of its own: the optimizer can then neither copy the parser
    into every place a field is used nor push filters on fields below the parse,
    so each line is parsed exactly once.
    """
    keep = [c for c in df.columns if c != line] if keep is None else keep
    parsed = df.select(*keep, F.explode(F.array(csv_record(F.col(line), width, sep))).alias("_rec"))
    return parsed.select(
        *keep,
        F.array(*[F.col("_rec")[n] for n in positional_names(width)]).alias("fields"),
        F.col("_rec._corrupt_record").isNotNull().alias("bad_shape"),
    )


def most_fields(line: str, sep: str = ",") -> Column:
    """The most fields that a line can have, going by its separators (an aggregate)."""
    return F.max(F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit(""))) + 1)


def given_names(fields: Column | str) -> Column:
    """A header's names from its parsed fields: an empty name keeps its place, what lies behind the last is cut."""
    last = F.coalesce(F.array_max(F.transform(fields, lambda x, i: F.when(x.isNotNull(), i + 1))), F.lit(0))
    return F.transform(F.slice(fields, F.lit(1), last), lambda x: F.coalesce(x, F.lit("")))


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position; NULL when the position is 0, missing or past the end."""
    return F.get(fields, position - 1)
