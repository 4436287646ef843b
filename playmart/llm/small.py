"""Send a table to every task only when its counted size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each, some tens of megabytes at most.
MOST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """The rows, marked for broadcast if there are at most ``most``.  Beyond that a
    join shuffles both sides.  They are computed for the count, so pass a checkpoint."""
    return F.broadcast(rows) if rows.count() <= most else rows
