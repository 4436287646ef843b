"""Listening-activity reports over the event log: rankings, counts per time slot,
approximate audience sizes, and the time forms of each profile side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.operators import approx, filters
from playmart.plans import lake


def top_songs_by_plays(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (artist, song) pairs with most distinct plays, ties by artist then song."""
    plays = lake.distinct_plays(log).filter(F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist").asc(), F.col("song").asc()]
    return approx.top_k(counts, order, k).select("rank", "artist", "song", "plays")


def plays_by_weekday_hour(log: DataFrame) -> DataFrame:
    """Distinct plays per (weekday name, UTC hour) that occurs."""
    return (
        lake.time(lake.distinct_plays(log))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def time_conventions(log: DataFrame) -> DataFrame:
    """Every time form the profiles use, for each distinct play instant."""
    instants = filters.plays(log).select("ts").distinct()
    t = tf.utc_timestamp("ts")
    return instants.select(
        "ts",
        tf.epoch_seconds("ts").alias("epoch_seconds"),
        tf.text_seconds("ts").alias("as_text"),
        t.alias("as_timestamp"),
        tf.hour(t).alias("hour"),
        tf.iso_week(t).alias("week"),
        tf.calendar_year(t).alias("year"),
        tf.weekday_monday0(t).alias("weekday_monday0"),
        tf.weekday_sunday0(t).alias("weekday_sunday0"),
        tf.weekday_name(t).alias("weekday_name"),
    )


def approx_daily_active_users(log: DataFrame) -> DataFrame:
    """Estimated distinct logged-in users per UTC day of the event time, any page."""
    active = filters.known_user(log).select(
        F.to_date(tf.utc_timestamp("ts")).alias("day"), "userId"
    )
    return approx.approx_distinct(active, ["day"], "userId", "active_users", approx.TIGHT_BITS)


def approx_listeners_per_song(log: DataFrame) -> DataFrame:
    """Estimated distinct logged-in listeners per song title among plays."""
    plays = filters.plays(log).filter(F.col("song").isNotNull())
    listeners = plays.select(
        "song", F.when(F.col("userId") != "", F.col("userId")).alias("userId")
    )
    return approx.approx_distinct(listeners, ["song"], "userId", "listeners", approx.DEFAULT_BITS)


def files_per_folder(log: DataFrame) -> DataFrame:
    """Number of distinct log files per folder (the file path without its name)."""
    folder = F.regexp_extract(F.col("src_file"), r"^(.*)/[^/]*$", 1)
    return (
        log.select(folder.alias("folder"), "src_file")
        .groupBy("folder")
        .agg(F.count_distinct("src_file").alias("file_count"))
    )
