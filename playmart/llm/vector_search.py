"""Exact nearest vectors by inner product, with bounds that rule most candidates out.

The largest values of each vector are multiplied first, for a whole block of queries
and candidates in one matrix product.  What was left out can add only so much, which
bounds each score from below and above.  Candidates whose upper bound misses the k-th
lower bound are out; a second product over more of the values narrows the bounds, and
those that are left get their whole score.  A task holds one block of queries and one
of candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a task, and queries whose bounds are held at a time.
CANDIDATES, QUERIES, AT_A_TIME = 8192, 8192, 512
#: Share of all values that has been read after each step.
STEPS = (0.35, 0.7)


def whole_parts(vector: str, scale: int = 64) -> Column:
    """floor(scale * x) of each component x, as longs; null if a component is null, not a number or infinite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(fine, F.transform(x, lambda v: F.floor(v * scale)))


def top_scores(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best (query id, row id, score) of each query among rows sorted by id, its own row left out."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
    q_all, x = queries.astype(kind), rows.astype(kind)
    size = np.abs(rows)
    read = []
    if len(rows) > 4 * k and kind is not np.int64:
        for level in np.unique(np.quantile(size, [1 - s for s in STEPS]).astype(np.int64))[::-1]:
            seen = size > level
            read.append((np.ascontiguousarray((x * seen).T), np.ascontiguousarray((~seen).astype(kind).T) * level))
    found = []
    for at in range(0, len(q_all), AT_A_TIME):
        q, own_ids = q_all[at : at + AT_A_TIME], query_ids[at : at + AT_A_TIME]
        alive = own_ids[:, None] != ids[None, :]
        for partial, rest in read:
            known, open_part = q @ partial, np.abs(q) @ rest
            lower = np.where(alive, known - open_part, -np.inf)
            bound = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
            alive &= known + open_part >= bound[:, None]
        for i, vector in enumerate(q):
            left = np.flatnonzero(alive[i])
            score = x[left] @ vector
            if len(left) > k:
                best = np.flatnonzero(score >= np.partition(score, len(left) - k)[len(left) - k])
                left, score = left[best], score[best]
            order = np.lexsort((ids[left], -score))[:k]
            found += zip([int(own_ids[i])] * len(order), ids[left[order]].tolist(), score[order].astype(np.int64).tolist(), strict=True)
    return found


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _search(k: int):
    def matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        table = table.sort_by("vec_id")
        width = pc.list_value_length(table["parts"]).to_numpy()
        out = {}
        for w in np.unique(width).tolist():
            own = table.filter(pa.array(width == w))
            values = own["parts"].combine_chunks().flatten().to_numpy()
            out[w] = own["vec_id"].to_numpy(), values.reshape(len(own), w)
        return out

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        q, x = matrix(queries), matrix(rows)
        found = [r for w in q.keys() & x.keys() for r in top_scores(q[w][1], q[w][0], x[w][1], x[w][0], k)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both need ``vec_id`` (long) and ``embedding``.  Components count as
    ``floor(scale * x)``.  A query's own id is left out, ties go to the smaller id,
    and vectors that are null or hold a null or non-finite component take no part;
    vectors of different lengths never meet.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``.  Every query block meets every candidate block in
    a task of its own.
    """
    rows = vectors.select("vec_id", whole_parts("embedding", scale).alias("parts")).where("parts is not null")
    asked = queries.select("vec_id", whole_parts("embedding", scale).alias("parts")).where("parts is not null")
    blocks, query_blocks = vectors.count() // CANDIDATES + 1, queries.count() // QUERIES + 1
    left = asked.withColumn("q", (F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))).cast("int")).withColumn("c", _every(blocks))
    right = rows.withColumn("c", (F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).cast("int")).withColumn("q", _every(query_blocks))
    found = (
        left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
