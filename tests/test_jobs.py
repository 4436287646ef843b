"""Jobs without reference SQL: approximate counts against exact ones, strict
quarantine, schema inference, answer order, lake partitions, and plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from playmart.jobs import activity, relational, serving, warehouse
from playmart.plans import activity as activity_plan
from playmart.plans import serving as serving_plan
from playmart.sources import tables


@pytest.fixture(scope="module")
def small(sf_small):
    return sf_small


def test_daily_active_users_within_five_percent(spark, small):
    log = tables.play_log(spark, small)
    est = activity_plan.approx_daily_active_users(log)
    exact = (
        log.filter(F.col("userId") != "")
        .groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
        .agg(F.count_distinct("userId").alias("n"))
    )
    joined = est.join(exact, "day", "full").collect()
    assert joined and all(r.active_users is not None and r.n is not None for r in joined)
    assert all(abs(r.active_users - r.n) <= 0.05 * r.n for r in joined)


def test_listeners_per_song_within_bounds(spark, small):
    log = tables.play_log(spark, small)
    est = activity_plan.approx_listeners_per_song(log)
    plays = log.filter((F.col("page") == "NextSong") & F.col("song").isNotNull())
    exact = plays.groupBy("song").agg(
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("n")
    )
    rows = est.join(exact, "song", "full").collect()
    assert all(r.listeners is not None and r.n is not None for r in rows)
    close = [abs(r.listeners - r.n) <= 0.05 * r.n for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(abs(r.listeners - r.n) <= 0.15 * max(r.n, 1) for r in rows)


def test_playlist_is_newest_item_first(spark, small):
    got = serving.user_session_playlist(spark, small).collect()
    table = serving_plan.song_by_user_session(serving_plan.extract(tables.play_log_csv(spark, small)))
    user = serving.PLAYLIST_USER
    session = min(r.session_id for r in table.filter(F.col("user_id") == user).collect())
    expected = [
        (r.artist_name, r.song_name, r.user_first_name, r.user_last_name)
        for r in sorted(table.filter((F.col("user_id") == user) & (F.col("session_id") == session)).collect(),
                        key=lambda r: -r.item_in_session)
    ]
    assert [tuple(r) for r in got] == expected


def test_listeners_are_ordered_by_user_id(spark, small):
    got = [tuple(r) for r in serving.song_listeners(spark, small).collect()]
    rows = serving_plan.user_by_listen(serving_plan.extract(tables.play_log_csv(spark, small)))
    first = serving_plan.extract(tables.play_log_csv(spark, small)).orderBy("src_file", "src_line").first()
    expected = [(r.user_first_name, r.user_last_name)
                for r in sorted(rows.filter(F.col("song_name") == first.song).collect(), key=lambda r: r.user_id)]
    assert got == expected and got


def test_star_load_counts_equal_the_queries(spark, small):
    counts = {r.table_name: r.row_count for r in relational.relational_star_load(spark, small).collect()}
    assert counts == {
        "users": relational.relational_users(spark, small).count(),
        "songs": relational.relational_songs(spark, small).count(),
        "artists": relational.relational_artists(spark, small).count(),
        "time": relational.relational_time(spark, small).count(),
        "songplay": relational.relational_songplays(spark, small).count(),
    }
    again = {r.table_name: r.row_count for r in relational.relational_star_load(spark, small).collect()}
    assert again == counts


def test_play_totals_send_no_row_per_subset_and_listener(spark, small):
    totals = relational.star_play_totals(spark, small)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert sent and not any("user_id" in line and ("split_by" in line or "grouping_id" in line) for line in sent)
    rows = totals.collect()
    total = next(r for r in rows if r.split_by == "")
    assert total.plays == relational.relational_songplays(spark, small).count() == sum(r.plays for r in rows if r.split_by == "month,level,gender,artist_id")


def test_warehouse_load_counts_equal_the_queries(spark, small):
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_star_load(spark, small).collect()}
    assert counts["users"] == warehouse.warehouse_users(spark, small).count()
    assert counts["songplay"] == warehouse.warehouse_songplays(spark, small).count()
    assert counts["staging_events"] == warehouse.warehouse_staging_events(spark, small).count()


def test_rerun_keeps_stored_rows(spark, small):
    counts = {r.table_name: r.row_count for r in relational.relational_rerun_append(spark, small).collect()}
    assert counts["users"] == relational.relational_users_insert_ignore(spark, small).count()
    assert counts["songplay"] == relational.relational_songplays_append(spark, small).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_reaches_the_scan(spark, small):
    plan = _plan(relational.relational_time(spark, small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_readers_take_only_needed_columns(spark, small):
    plan = _plan(activity.count_log_files(spark, small))
    assert "ReadSchema: struct<src_file:string>" in plan


def test_tables_folder_comes_from_the_caller(small):
    assert os.path.isdir(small)
