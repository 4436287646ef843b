"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from importlib import resources

import duckdb
import pandas as pd


def reference_sql(name: str) -> str:
    return resources.files("playmart.jobs").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame) -> list[dict]:
    recs = pdf.astype(object).where(pd.notna(pdf), None).to_dict("records")
    return recs


def assert_same_rows(spark_df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> None:
    expected = duckdb_rows(sql, tables_dir)
    cols = [c for c in spark_df.columns if c not in ignore]
    assert list(expected.columns) == list(spark_df.columns), (list(expected.columns), spark_df.columns)
    got = normalized(spark_rows(spark_df), cols)
    want = normalized(pandas_rows(expected), cols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
