"""Operators on small rows built here, including odd rows: ties, nulls,
repeated rows and keys, halves of an input applied one after the other."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playmart.functions import casts, ids
from playmart.functions import time as tf
from playmart.operators import joins, keys
from playmart.plans import relational
from playmart.sources import tables


def test_time_forms_match_the_three_conventions(spark):
    rows = [(1541106106796,), (1541109599796,), (1543171228796,), (1546214400000,), (1764633599500,), (1767139199999,)]
    df = spark.createDataFrame(rows, "ts long")
    t = tf.utc_timestamp("ts")
    got = df.select(
        "ts", tf.epoch_seconds("ts").alias("s"), tf.text_seconds("ts").alias("txt"),
        tf.hour(t).alias("h"), tf.iso_week(t).alias("w"), tf.calendar_year(t).alias("y"),
        tf.weekday_monday0(t).alias("m0"), tf.weekday_sunday0(t).alias("s0"), tf.weekday_name(t).alias("n"),
    ).orderBy("ts").collect()
    assert [tuple(r) for r in got] == [
        (1541106106796, 1541106107, "2018-11-01 21:01:46", 21, 44, 2018, "3", "4", "Thu"),
        (1541109599796, 1541109600, "2018-11-01 21:59:59", 21, 44, 2018, "3", "4", "Thu"),
        (1543171228796, 1543171229, "2018-11-25 18:40:28", 18, 47, 2018, "6", "0", "Sun"),
        (1546214400000, 1546214400, "2018-12-31 00:00:00", 0, 1, 2018, "0", "1", "Mon"),
        (1764633599500, 1764633600, "2025-12-01 23:59:59", 23, 49, 2025, "0", "1", "Mon"),
        (1767139199999, 1767139200, "2025-12-30 23:59:59", 23, 1, 2025, "1", "2", "Tue"),
    ]


def test_time_forms_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(1764633599500,)], "ts long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(tf.hour(tf.utc_timestamp("ts")).alias("h"), tf.text_seconds("ts").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["h"], row["t"]) == (23, "2025-12-01 23:59:59")


def test_round_to_int_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (2.4,), (None,)], "x double")
    assert [r[0] for r in df.select(casts.round_to_int("x")).collect()] == [3, -3, 2, None]


def test_sequential_id_is_consecutive_in_order_with_ties_and_many_partitions(spark):
    random.seed(7)
    rows = [(f"f{random.randint(0, 5)}", random.randint(1, 40), i) for i in range(3000)]
    rows += [("f1", 7, -1)] * 500  # one hot run of identical order keys
    df = spark.createDataFrame(rows, "src_file string, src_line long, payload long").repartition(13)
    numbered = ids.sequential_id(df, ["src_file", "src_line"], "id", start=101, partitions=11)
    got = numbered.select("id", "src_file", "src_line").collect()
    assert sorted(r.id for r in got) == list(range(101, 101 + len(rows)))
    by_id = sorted(got, key=lambda r: r.id)
    keys_in_id_order = [(r.src_file, r.src_line) for r in by_id]
    assert keys_in_id_order == sorted(keys_in_id_order)


def test_first_and_last_per_key_follow_the_order_not_the_input(spark):
    rows = [("a", 3, "x3"), ("a", 1, "x1"), ("a", 2, "x2"), ("b", 5, "y5"), (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, o long, v string").repartition(3)
    first = {r.k: r.v for r in keys.first_per_key(df, ["k"], ["o"], ["v"]).collect()}
    last = {r.k: r.v for r in keys.last_per_key(df, ["k"], ["o"], ["v"]).collect()}
    assert first == {"a": "x1", "b": "y5", None: "n1"}
    assert last == {"a": "x3", "b": "y5", None: "n2"}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_ignore_keeps_stored_rows_and_is_idempotent_and_splits(spark):
    stored = spark.createDataFrame([(1, "old")], "k long, v string")
    incoming = spark.createDataFrame(
        [(1, "new", 1), (2, "b1", 2), (2, "b2", 3), (3, "c", 4)], "k long, v string, o long"
    )
    once = keys.insert_ignore(stored, incoming, ["k"], ["o"])
    assert _rows(once) == [(1, "old"), (2, "b1"), (3, "c")]
    assert _rows(keys.insert_ignore(once, incoming, ["k"], ["o"])) == _rows(once)
    first, second = incoming.filter("o <= 2"), incoming.filter("o > 2")
    halves = keys.insert_ignore(keys.insert_ignore(stored, first, ["k"], ["o"]), second, ["k"], ["o"])
    assert _rows(halves) == _rows(once)


def test_upsert_last_wins_is_idempotent_and_splits(spark):
    stored = spark.createDataFrame([(1, "old"), (9, "keep")], "k long, v string")
    incoming = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 3)], "k long, v string, o long")
    once = keys.upsert_last_wins(stored, incoming, ["k"], ["o"])
    assert _rows(once) == [(1, "b"), (2, "c"), (9, "keep")]
    assert _rows(keys.upsert_last_wins(once, incoming, ["k"], ["o"])) == _rows(once)
    halves = keys.upsert_last_wins(
        keys.upsert_last_wins(stored, incoming.filter("o = 1"), ["k"], ["o"]),
        incoming.filter("o > 1"), ["k"], ["o"],
    )
    assert _rows(halves) == _rows(once)


def test_song_lookup_keeps_every_play_and_takes_the_lowest_song(spark):
    songs = spark.createDataFrame(
        [("S2", "T", "A1", 100.0), ("S1", "T", "A1", 100.0), ("S3", "U", "A1", 200.0)],
        "song_id string, title string, artist_id string, duration double",
    )
    artists = spark.createDataFrame([("A1", "Art")], "artist_id string, name string")
    plays = spark.createDataFrame(
        [("T", "Art", 100.0), ("T", "Art", 101.0), ("T", "art", 100.0), (None, "Art", 100.0), ("U", "Art", 200.0)],
        "song string, artist string, length double",
    )
    got = [(r.song, r.artist, r.length, r.song_id) for r in joins.lookup_songs(plays, songs, artists).collect()]
    assert len(got) == 5
    assert ("T", "Art", 100.0, "S1") in got and ("U", "Art", 200.0, "S3") in got
    assert sum(1 for g in got if g[3] is None) == 3


def test_line_ids_are_consecutive_in_file_order(spark):
    lines = [(f, n) for f, step in (("b", 1), ("a", 7), ("c", 1000)) for n in range(-3, 60) for _ in range(1 + (n % 5 == 0)) for n in (n * step,)]
    rows = ids.line_id(spark.createDataFrame(lines, "f string, n long").repartition(5), "f", "n", "i", start=10, range_lines=16).collect()
    assert [r.i for r in sorted(rows, key=lambda r: r.i)] == list(range(10, 10 + len(lines)))
    assert [(r.f, r.n) for r in sorted(rows, key=lambda r: r.i)] == sorted(lines)


def test_facts_look_their_songs_up_once(spark, sf_small):
    plan = relational.songplays(tables.play_log(spark, sf_small), tables.song_catalog(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1
