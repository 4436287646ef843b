"""File scans on small files written here, with odd content."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from playmart import schemas
from playmart.sinks import files as sinks
from playmart.sources import  tables


def _folder() -> str:
    return tempfile.mkdtemp(prefix="playmart-src-")


def test_quoted_csv_roundtrip_keeps_text(spark, sf_small):
    df = tables.play_log_csv(spark, sf_small).select(*schemas.EXTRACT_COLUMNS)
    root = os.path.join(_folder(), "extract")
    sinks.write_csv_quoted(df, root)
    back = sinks.read_csv_text(spark, root, schemas.EXTRACT)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    first = next(p for p in sorted(os.listdir(root)) if p.endswith(".csv"))
    with open(os.path.join(root, first), encoding="utf-8") as f:
        assert f.readline().startswith('"artist","firstName"')


def test_raw_lines_are_parsed_once(spark, sf_small):
    from playmart.plans import warehouse

    staged = warehouse.staging_events(tables.raw_log_lines(spark, sf_small))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_quoted_line_breaks_survive_the_extract(spark):
    path = os.path.join(_folder(), "extract")
    rows = spark.createDataFrame([("a\nb", 'c"d'), ("", " e ")], "artist string, song string")
    sinks.write_csv_quoted(rows, path)
    assert sorted(sinks.read_csv_text(spark, path, rows.schema).collect()) == sorted(rows.collect())
