"""What users do over time: their sessions, songs they skip, their subscription levels, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import casts
from playmart.functions import time as tf
from playmart.operators import filters
from playmart.plans import lake


def session_summary(log: DataFrame) -> DataFrame:
    """One row per user and session with plays: their number, distinct songs, first and last play.

    A repeated event counts once.  A play without artist or song counts as a
    play but not as a song.
    """
    plays = filters.known_user(lake.distinct_plays(log)).select(
        casts.text_to_long("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "artist", "song", "ts"
    )
    songs = plays.groupBy("user_id", "session_id", "artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return songs.groupBy("user_id", "session_id").agg(
        F.sum("plays").alias("plays"),
        F.count_if(F.col("artist").isNotNull() & F.col("song").isNotNull()).alias("distinct_songs"),
        tf.utc_timestamp(F.min("first")).alias("first_play"),
        tf.utc_timestamp(F.max("last")).alias("last_play"),
    )


def _runs(rows: DataFrame, key: list[str], order: list[str], name: str) -> DataFrame:
    """Number the unbroken runs of one level within each key, and reduce each to a row."""
    along = Window.partitionBy(*key).orderBy(*order)
    opens = F.coalesce(F.col("level") != F.lag("level").over(along), F.lit(True)).cast("int")
    numbered = rows.withColumn("_opens", opens).withColumn(name, F.sum("_opens").over(along))
    return numbered.groupBy(*key, name).agg(F.first("level").alias("level"), F.min("first").alias("first"), F.max("last").alias("last"))


def user_level_history(log: DataFrame) -> DataFrame:
    """Each unbroken run of a user's events with one level, in arrival order.

    Runs are first found within each log file and then joined across files, so
    a user with a large share of all events is never sorted whole in one task.
    """
    events = filters.known_user(log).select(
        casts.text_to_long("userId").alias("user_id"), "level", *filters.LOG_ORDER, F.col("ts").alias("first"), F.col("ts").alias("last")
    )
    in_files = _runs(events, ["user_id", "src_file"], ["src_line"], "run")
    return _runs(in_files, ["user_id"], ["src_file", "run"], "period").select(
        "user_id",
        F.col("period").cast("int").alias("period"),
        "level",
        tf.utc_timestamp("first").alias("first_event"),
        tf.utc_timestamp("last").alias("last_event"),
    )


def weekly_user_retention(log: DataFrame) -> DataFrame:
    """Users by the week of their first play, and how many of them play in each later week."""
    day = F.to_date(tf.utc_timestamp("ts"))
    weeks = filters.known_user(filters.plays(log)).select("userId", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    active = cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Everyone plays in the first week, so it also holds the size of the cohort.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", size.alias("cohort_users"), "active_users")


#: Items of a session that are looked through together.
ITEMS_PER_RANGE = 10_000


def song_skip_counts(log: DataFrame, range_items: int = ITEMS_PER_RANGE) -> DataFrame:
    """Plays of each song, and how many of them ended early because the listener went on to another.

    A play is skipped when a later item of its session, itself a play, starts before
    the song's length has passed.  Sessions are looked through by ranges of items and
    then across ranges, so that one very long session is not sorted in one task.
    """
    plays = lake.distinct_plays(log).select("sessionId", "itemInSession", "artist", "song", "length", "ts")
    plays = plays.withColumn("range", F.floor(F.col("itemInSession") / range_items))
    from_last = Window.partitionBy("sessionId", "range").orderBy(F.desc("itemInSession")).rangeBetween(Window.unboundedPreceding, -1)
    ranges = plays.groupBy("sessionId", "range").agg(F.min("ts").alias("starts"))
    later = Window.partitionBy("sessionId").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    after = ranges.select("sessionId", "range", F.min("starts").over(later).alias("after")).where("after is not null")
    # least() passes over nulls: the last play of a session has no next one.
    following = F.least(F.min("ts").over(from_last), F.col("after"))
    ended = plays.join(after, ["sessionId", "range"], "left").withColumn("next", following)
    skipped = (F.col("next") - F.col("ts")) / F.lit(1000.0) < F.col("length")
    return filters.not_null(ended, "artist", "song").groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skipped")
    )


_DAY_MS, _SLOT_MS = 86_400_000, 600_000


def peak_open_sessions(log: DataFrame) -> DataFrame:
    """The largest number of sessions open at one instant of each UTC day with events, and when first.

    A session is open from its first to its last event, both included.  Openings and
    closings are summed per millisecond, then within slots of ten minutes, and the
    slots are joined by a running sum, which has 144 rows a day.
    """
    sessions = log.groupBy("sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    days = log.select(F.floor(F.col("ts") / _DAY_MS).alias("day")).distinct()
    changes = (
        sessions.select(F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("n")))).alias("c"))
        .select("c.*")
        .unionByName(days.select((F.col("day") * _DAY_MS).alias("at"), F.lit(0).alias("n")))
    )
    moments = changes.groupBy("at").agg(F.sum("n").alias("n")).withColumn("slot", F.floor(F.col("at") / _SLOT_MS))
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = moments.groupBy("slot").agg(F.sum("n").alias("n")).select("slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("open_before"))
    within = F.sum("n").over(Window.partitionBy("slot").orderBy("at"))
    counted = moments.withColumn("within", within).join(slots, "slot").select(
        F.floor(F.col("at") / _DAY_MS).alias("day"), F.struct((F.col("open_before") + F.col("within")).alias("n"), (-F.col("at")).alias("before")).alias("open")
    )
    peaks = counted.join(days, "day", "left_semi").groupBy("day").agg(F.max("open").alias("peak"))
    return peaks.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
        F.col("peak.n").alias("peak_sessions"),
        tf.utc_timestamp(-F.col("peak.before")).alias("peak_at"),
    )
