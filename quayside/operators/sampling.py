"""Seeded Bernoulli sampling that does not depend on partitioning.

Each row is kept when a hash of its key and the seed falls below the
fraction, so every row is an independent trial, every class (stratum) gets
the same expected fraction, and a rerun over the same rows picks the same
sample however the input is split into tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def _uniform(seed: int, key: Sequence[str]) -> F.Column:
    """A pseudo-random number in [0, 1) determined by the seed and the key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def bernoulli_sample(df: DataFrame, fraction: float, *, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``; ``key`` must identify the row."""
    return df.where(_uniform(seed, key) < F.lit(fraction))


def stratified_sample(
    df: DataFrame, stratum: str, fractions: Mapping[object, float], *, seed: int, key: Sequence[str],
    default: float = 0.0,
) -> DataFrame:
    """Keep rows of each stratum with its own probability (``default`` for unlisted strata)."""
    frac = F.lit(default)
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == F.lit(value), F.lit(f)).otherwise(frac)
    return df.where(_uniform(seed, key) < frac)
