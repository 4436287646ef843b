"""Keyed catalog tables: their layout, what a lookup reads, and very frequent keys."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from playmart.plans import serving
from playmart.sinks import keyed
from playmart.sources import tables


@pytest.fixture(scope="module")
def exports(spark, sf_small):
    rows = tables.play_log_csv(spark, sf_small)
    counts = {r.table_name: r.row_count for r in serving.load_tables(spark, "keyed_lookups", rows, buckets=8).collect()}
    return serving.extract(rows), counts


def test_lookup_reads_one_bucket_in_the_wanted_order(spark, exports):
    extract, _ = exports
    table = serving.song_by_user_session(extract)
    user, session = table.where("user_id = 26").groupBy("user_id", "session_id").count().orderBy(F.desc("count")).first()[:2]
    found = keyed.lookup(spark, "keyed_lookups", "song_by_user_session", user_id=user, session_id=session)
    # A plan names the buckets it reads only where it also keeps them apart.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        shown = keyed.lookup(spark, "keyed_lookups", "song_by_user_session", user_id=user, session_id=session)
        assert "SelectedBucketsCount: 1 out of 8" in shown._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    items = [r.item_in_session for r in found.collect()]
    assert len(items) > 1 and items == sorted(items, reverse=True)
    assert len(items) == table.where((F.col("user_id") == user) & (F.col("session_id") == session)).count()
    one = keyed.lookup(spark, "keyed_lookups", "song_by_user_session", user_id=user, session_id=session, item_in_session=items[0])
    assert one.count() == 1


def test_lookup_needs_the_whole_key(spark, exports):
    with pytest.raises(ValueError, match="session_id"):
        keyed.lookup(spark, "keyed_lookups", "song_by_user_session", user_id=26)
    with pytest.raises(ValueError, match="artist_name"):
        keyed.lookup(spark, "keyed_lookups", "song_by_session", session_id=1, artist_name="x")
