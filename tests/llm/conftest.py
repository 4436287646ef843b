from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def tables(spark, sf_small):
    """Reads a table of the small test folder."""
    return lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for these tests: null and empty fields, repeated rows, a long text, and
    extra columns named like those that the operators add."""
    long_text = " ".join(f"word{i} stands here" for i in range(40_000))
    rows = [
        (1, "the quick brown fox jumps over the lazy dog", "en", "a"), (1, "the quick brown fox jumps over the lazy dog", "en", "a"),
        (2, None, None, None), (3, "", "en", "b"), (4, " \n\t ", "en", None), (5, long_text, "en", "a"), (6, long_text + " end", "en", "b"),
        (7, "12 34 !!", None, "c"), (8, "a", "fr", "c"), (9, "\n\nd d d d d\n\nd d d d d\n", "fr", "c"),
    ]
    return spark.createDataFrame(
        [(*r, 1, "x", 2.0) for r in rows], "doc_id long, text string, lang string, source string, size int, component_id string, score double"
    )
