"""Report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import activity, affinity, audience, diagnosis
from playmart.session import ensure_checkpoint_dir, new_work_dir
from playmart.sinks import files
from playmart.sources import tables

# Rows shown by a quick look at a table.
PREVIEW_ROWS = 5


def top_songs_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played (artist, song) pairs among distinct plays."""
    return activity.top_songs_by_plays(tables.play_log(spark, root), 10)


def plays_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays per weekday name and UTC hour."""
    return activity.plays_by_weekday_hour(tables.play_log(spark, root))


def time_conventions(spark: SparkSession, root: str) -> DataFrame:
    """All time forms of each distinct play instant, side by side."""
    return activity.time_conventions(tables.play_log(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per UTC day (within 5%)."""
    return activity.approx_daily_active_users(tables.play_log(spark, root))


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per song title."""
    return activity.approx_listeners_per_song(tables.play_log(spark, root))


def count_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Log files a load covers, per month folder."""
    return activity.files_per_folder(tables.play_log(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """A quick look: a few rows of the stored users table."""
    return tables.stored_users(spark, root).limit(PREVIEW_ROWS)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user, stored by user and session and read back."""
    summary = audience.session_summary(tables.play_log(spark, root))
    path = f"{new_work_dir(spark, 'serving')}/session_summary"
    files.write_keyed(summary, path, ["user_id"], [F.col("session_id").asc()])
    return files.read_parquet(spark, path, summary.schema)


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Free and paid periods of each user in arrival order."""
    return audience.user_level_history(tables.play_log(spark, root))


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Listeners by the week of their first play, and how many return each later week."""
    return audience.weekly_user_retention(tables.play_log(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Late log lines per log day and days of lateness."""
    return diagnosis.late_event_report(tables.play_log(spark, root))


def catalog_record_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the songs whose catalog records disagree on duration or year."""
    return diagnosis.catalog_record_conflicts(tables.song_catalog(spark, root))


def unmatched_play_causes(spark: SparkSession, root: str) -> DataFrame:
    """Plays left without a song by the relational load, and why."""
    return diagnosis.unmatched_play_causes(tables.play_log(spark, root), tables.song_catalog(spark, root))


def song_skip_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each song was played, and how often skipped."""
    return audience.song_skip_counts(tables.play_log(spark, root))


def peak_open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of each day, to plan capacity."""
    return audience.peak_open_sessions(tables.play_log(spark, root))


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs that go with each song."""
    ensure_checkpoint_dir(spark)
    return affinity.songs_played_together(tables.play_log(spark, root))


def user_song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs for each user that they have not played."""
    ensure_checkpoint_dir(spark)
    return affinity.recommended_songs(tables.play_log(spark, root))
