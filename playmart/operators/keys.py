"""One row per key, and the two ways of merging new rows into a keyed table.

"First row per key" and "last row per key" are aggregations, not windows:
``min_by``/``max_by`` over the arrival order combine rows map-side before the
shuffle, so a key that holds a large share of all rows (a heavy user, a hot
title) is reduced to one row per task before it moves, instead of being sorted
whole inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _payload(df: DataFrame, key: Sequence[str], columns: Sequence[str] | None) -> list[str]:
    return list(columns) if columns is not None else [c for c in df.columns if c not in key]


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], columns, agg) -> DataFrame:
    payload = _payload(df, key, columns)
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*key).agg(agg(F.struct(*payload), order_struct).alias("_picked"))
    return picked.select(*key, *[F.col("_picked")[c].alias(c) for c in payload])


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The earliest row in ``order`` for each ``key``; ``columns`` default to all others."""
    return _pick(df, key, order, columns, F.min_by)


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The latest row in ``order`` for each ``key``; ``columns`` default to all others."""
    return _pick(df, key, order, columns, F.max_by)


def _key_side(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key columns of ``df`` under private names, for an unambiguous join."""
    return df.select(*[F.col(k).alias(f"_key_{k}") for k in key])


def _same_key(left: DataFrame, key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(F.col(f"_key_{k}")) for k in key])


def insert_ignore(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Insert, ignoring key conflicts: stored rows win, then the first incoming row per key.

    Applying the same rows twice changes nothing, and applying two batches in
    arrival order equals applying them at once.
    """
    cols = target.columns
    firsts = first_per_key(incoming, key, order, [c for c in cols if c not in key])
    new_rows = firsts.join(_key_side(target, key), _same_key(firsts, key), "left_anti")
    return target.unionByName(new_rows.select(*cols))


def upsert_last_wins(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Upsert: the last incoming row per key replaces the stored row with that key.

    ``target`` must hold one row per key.  Re-applying the same batch changes
    nothing, and batches applied in arrival order equal one merge of all rows.
    """
    cols = target.columns
    latest = last_per_key(incoming, key, order, [c for c in cols if c not in key]).select(*cols)
    return replace_keys(target, latest, key)


def replace_keys(target: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` (one per key) replace the ``target`` rows with the same key;
    other target rows stay unchanged."""
    kept = target.join(_key_side(incoming, key), _same_key(target, key), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))
