"""The cast rules for landed text.

Three regimes meet in this warehouse:

* lenient (the cleaning transform): bad text becomes NULL;
* legacy integers: the non-ANSI integer cast, which cuts a fraction toward zero;
* strict (the typed load): a value either parses exactly or the file is rejected.

Each rule is a regular-expression gate followed by ``try_cast``, so no rule
ever raises under ANSI mode and every rule runs inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific ASCII number: '34', '34.0', '.5', '1.', '1e2', '-1'.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A plain integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# An integer with an optional fraction that is cut off: '1', '1.9', '-1.9', '.5'.
TRUNCATED_INTEGER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Space-trimmed decimal or scientific number to double; 'NaN' is NaN; other text is NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def _cut_fraction(t: Column) -> Column:
    """'-1.9' -> '-1', '.5' -> '0': sign plus the whole part (0 when empty)."""
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    return F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole))


def legacy_int(c: Column | str) -> Column:
    """Space-trimmed integer with an optional fraction cut toward zero; NULL out of int range.

    This is the legacy (non-ANSI) string-to-int cast: '1.0' and ' 1' give 1,
    '.5' gives 0, '-1.9' gives -1; exponents, words and '' give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(TRUNCATED_INTEGER_PATTERN), _cut_fraction(t).try_cast("int"))


def roster_int(c: Column | str) -> Column:
    """Text-table integer: no trimming, optional sign and fraction (cut off), else NULL."""
    t = _col(c)
    return F.when(t.rlike(TRUNCATED_INTEGER_PATTERN), _cut_fraction(t).try_cast("int"))


def strict_int(c: Column | str) -> Column:
    """Space-trimmed sign and ASCII digits in int range; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """Space-trimmed decimal, scientific or 'NaN'; anything else is NULL."""
    return lenient_double(c)
