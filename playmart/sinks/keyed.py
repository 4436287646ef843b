"""Catalog tables laid out for lookups by key.

A keyed table is bucketed by the last column of its partition key, so a lookup that
fixes the key reads one bucket: Spark picks buckets by a single column, and the last
one divides most finely.  Its rows lie sorted by key and clustering columns, so that
Parquet statistics skip most of the bucket.  The key layout, with the order in
which readers want the rows, is kept as table properties: whoever opens the table
learns it from the catalog.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.sinks import catalog

_PARTITION_KEY, _CLUSTERING = "playmart.partition_key", "playmart.clustering"
# Of a table expected to hold some 100 GB, a bucket then fills about one file.
BUCKETS = 512


@dataclass(frozen=True)
class KeyLayout:
    """The partition key, then the clustering columns, each with ``ascending`` or ``descending``."""

    partition_key: tuple[str, ...]
    clustering: tuple[tuple[str, str], ...]

    @property
    def bucket_column(self) -> str:
        return self.partition_key[-1]

    def clustering_order(self) -> list[Column]:
        return [F.col(c).desc() if d == "descending" else F.col(c).asc() for c, d in self.clustering]

    def role(self, column: str) -> str | None:
        """``partition``, ``clustering ascending``, ``clustering descending``, or null for other columns."""
        if column in self.partition_key:
            return "partition"
        return next((f"clustering {d}" for c, d in self.clustering if c == column), None)


def create_table(spark: SparkSession, db: str, table: str, schema: T.StructType, layout: KeyLayout, buckets: int = BUCKETS) -> None:
    """Create ``db.table`` empty, in buckets, with the layout in its properties."""
    sort = [*layout.partition_key, *(c for c, _ in layout.clustering)]
    catalog.create_table(
        spark, db, table, schema,
        buckets=catalog.Buckets([layout.bucket_column], sort, buckets),
        properties={_PARTITION_KEY: json.dumps(layout.partition_key), _CLUSTERING: json.dumps(layout.clustering)},
    )


def layout_of(spark: SparkSession, db: str, table: str) -> KeyLayout:
    """The key layout that the catalog holds for a table; a table without one has no key columns."""
    held = catalog.table_properties(spark, db, table)
    return KeyLayout(
        tuple(json.loads(held.get(_PARTITION_KEY, "[]"))),
        tuple((c, d) for c, d in json.loads(held.get(_CLUSTERING, "[]"))),
    )


def append(df: DataFrame, db: str, table: str) -> None:
    """Add rows to a keyed table, each bucket in few files.

    Rows are gathered by the bucket column before the write.  Adaptive execution
    divides what a very frequent value gathers, and its bucket then has several files.
    """
    column = layout_of(df.sparkSession, db, table).bucket_column
    catalog.append(df.hint("rebalance", column), db, table)


def lookup(spark: SparkSession, db: str, table: str, **key: object) -> DataFrame:
    """The rows of one key in clustering order.

    ``key`` gives a value for each column of the partition key, and for
    clustering columns if fewer rows are wanted.
    """
    layout = layout_of(spark, db, table)
    missing = [c for c in layout.partition_key if c not in key]
    other = [c for c in key if layout.role(c) is None]
    if missing or other:
        raise ValueError(f"{table}: no value for {missing}, no key columns: {other}")
    rows = catalog.read(spark, db, table)
    for column, value in key.items():
        rows = rows.where(F.col(column) == F.lit(value).cast(rows.schema[column].dataType))
    return rows.orderBy(*layout.clustering_order())
