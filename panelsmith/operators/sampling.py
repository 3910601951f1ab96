"""Deterministic sampling that does not depend on the order or partitioning of the input."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64


def seeded_uniform(seed: int, *id_columns: str) -> Column:
    """Return a deterministic pseudorandom value between 0 and 1 by hashing the seed and ``id_columns``."""
    return xxhash64(lit(seed), *id_columns) / float(2**64) + 0.5


def compute_sample_fraction(sample_size: int, row_count: int) -> float:
    """Return the fraction needed to sample at least ``sample_size`` rows, with a margin of ten standard deviations."""
    return min(
        1.0, (sample_size + 10 * math.sqrt(sample_size) + 100) / max(row_count, 1)
    )


def sample_rows(
    df: DataFrame, id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or return all rows if there are fewer.

    Rows are prefiltered during the scan, so tasks do not each send ``sample_size`` candidates.
    """
    random_key = seeded_uniform(seed, id_column)
    return (
        df.filter(random_key <= compute_sample_fraction(sample_size, df.count()))
        .orderBy(random_key, id_column)
        .limit(sample_size)
    )
