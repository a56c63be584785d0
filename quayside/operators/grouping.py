"""Grouping helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def survival_aggs() -> list[Column]:
    """passengers, survivors (Survived = 1) and their rate; NULL Survived counts only as a passenger."""
    passengers = F.count(F.lit(1))
    survivors = F.count(F.when(F.col("Survived") == 1, 1))
    return [
        passengers.alias("passengers"),
        survivors.alias("survivors"),
        (survivors / passengers).cast("double").alias("rate"),
    ]


def lower_median(sql_value: str, where: str | None = None) -> Column:
    """Exact lower middle of a group's values (the ceil(n/2)-th smallest), NULL when none.

    ``percentile_disc(0.5)`` picks the first value whose cumulative share reaches
    one half, which is the lower middle for an even count. It keeps a map of
    distinct values per group on the executors; nothing is collected to the driver.
    ``sql_value`` is a SQL expression; ``where`` an optional SQL filter.
    """
    filt = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {sql_value}){filt}")
