"""Connected components of a table of links.

Links that are counted and few are joined by one task.  More are contracted by
stars: each step links every neighbour of a node to the smallest id around that node
(first the larger neighbours, then the smaller ones) until nothing changes; a
node then points at the smallest id of its component.  The smallest id is an
aggregate joined back to the links, so a node with very many links is neither
gathered in one task nor sent to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

#: Links that one task joins by itself.
FEW_LINKS = 500_000


def _join_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = root[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    nodes = [node for node in root if find(node) != node]
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([find(n) for n in nodes], pa.int64())], ["node", "component"])


def _star(links: DataFrame, larger: bool) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    side = F.col("b") > F.col("a") if larger else F.col("b") <= F.col("a")
    moved = both.where(side).join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """The component of every node that a link names.

    ``links`` has two long columns ``a`` and ``b``; repeated links, links of a
    node to itself and an empty table are fine.  Returns ``node`` and
    ``component``, the smallest node id of the component, for each node that is
    not itself the smallest.  Up to ``few`` links are joined by one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    if links.count() <= few:
        return links.select("a", "b").coalesce(1).mapInArrow(_join_few, "node long, component long").checkpoint()
    now = links.select("a", "b").where("a <> b").distinct()
    seen = None
    while True:
        now = _star(_star(now, larger=True), larger=False).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
