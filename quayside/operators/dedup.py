"""Latest-record-wins de-duplication as an aggregate.

``max_by`` over a struct ordering key is a declarative aggregate, so Spark
pre-aggregates it on every executor before the shuffle: a key holding a third
of all rows is reduced to one candidate per task instead of being sorted in one
task, and the answer does not depend on the order rows arrive in.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (compared left to right)."""
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
