"""Bounded samples for training, and the split that holds rows back from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def sample_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each class, or all it has, chosen by a hash of the id.

    The share to take comes from the count of each class over all rows, so the
    result is as small for any input; classes are few.
    """
    counts = rows.groupBy(label).count().withColumnRenamed(label, "_class")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(float(1 << 53))
    return rows.join(F.broadcast(counts), F.col(label) == F.col("_class")).where(draw * F.col("count") < most).drop("_class", "count")
