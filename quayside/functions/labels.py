"""Labels derived from passenger text: age buckets, titles, surnames and decks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bucket bounds and labels of the passenger cleaning step:
# under 18 is Child, under 60 is Adult, everything else Senior.
AGE_BOUNDS = [18.0, 60.0]
AGE_LABELS = ["Child", "Adult", "Senior"]


def bucketize(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by the first bound the value is strictly below, else the last label.

    NULL and NaN fall through every ``<`` test (Spark orders NaN above all
    numbers), so they take the last label; filter them first if that matters.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def title(name: Column | str) -> Column:
    """Honorific between the first ', ' and the next '.' of the trimmed name, else NULL."""
    n = F.trim(F.col(name) if isinstance(name, str) else name)
    start = F.instr(n, ", ")
    after = n.substr(start + 2, F.length(n))
    return F.when((start > 0) & (F.instr(after, ".") > 0), F.substring_index(after, ".", 1))


def surname(name: Column | str) -> Column:
    """Text before the first ',' of the trimmed name; NULL for names without a comma."""
    n = F.trim(F.col(name) if isinstance(name, str) else name)
    return F.when(F.instr(n, ",") > 0, F.substring_index(n, ",", 1))


def cabin_deck(cabin: Column | str) -> Column:
    """First character of the trimmed cabin list, upper-cased; NULL for NULL or empty."""
    t = F.trim(F.col(cabin) if isinstance(cabin, str) else cabin)
    return F.when(F.length(t) > 0, F.upper(t.substr(1, 1)))
