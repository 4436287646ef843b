"""Approximate distinct counts and top-k rankings.

``approx_distinct`` uses HyperLogLog sketches: each task keeps one of bounded size
per group, exact while a group has few values, and sketches merge across the
shuffle, so memory per group is bounded whatever the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's buckets; the relative standard deviation is about
# 0.8% with 14 and 1.6% with 12.
TIGHT_BITS = 14
DEFAULT_BITS = 12


def approx_distinct(
    df: DataFrame, group_by: Sequence[Column | str], value: str, alias: str, bits: int = DEFAULT_BITS
) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group, as a double; 0 for a group without any."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(bits)))
    return df.groupBy(*group_by).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(alias))


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order``, ranked 1..k.

    ``orderBy(...).limit(k)`` runs as a map-side top-k (each task keeps k rows),
    so only k rows per task move; the ranking window then sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
