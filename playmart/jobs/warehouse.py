"""Warehouse jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import checks
from playmart.plans import warehouse as wh
from playmart.session import ensure_checkpoint_dir, new_work_dir
from playmart.sinks import files
from playmart.sources import json_lines, tables

# Namespace of the warehouse tables.
NAMESPACE = "warehouse"


def _staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    events = wh.staging_events(tables.raw_log_lines(spark, root))
    songs = wh.staging_songs(tables.song_catalog(spark, root))
    return events, songs


def warehouse_staging_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed event staging from raw lines; lines that are not JSON objects are
    written to a quarantine dataset, and the staged rows are written and read back."""
    lines = tables.raw_log_lines(spark, root)
    out = new_work_dir(spark, "warehouse-staging")
    files.write_parquet(json_lines.quarantine(lines), f"{out}/quarantine")
    files.write_parquet(wh.staging_events(lines), f"{out}/staging_events")
    return files.read_parquet(spark, f"{out}/staging_events", wh.TABLES["staging_events"])


def warehouse_staging_songs(spark: SparkSession, root: str) -> DataFrame:
    """The catalog staged by column name, repeats included."""
    return wh.staging_songs(tables.song_catalog(spark, root))


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Staged events of any page matched on artist name and title, duplicates removed."""
    events, songs = _staged(spark, root)
    return wh.songplays(events, songs)


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user tuples over all staged events."""
    events, _ = _staged(spark, root)
    return wh.users(events)


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct song tuples of the staged catalog."""
    return wh.songs(wh.staging_songs(tables.song_catalog(spark, root)))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist tuples of the staged catalog."""
    return wh.artists(wh.staging_songs(tables.song_catalog(spark, root)))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct event instant of any page."""
    events, _ = _staged(spark, root)
    return wh.time(events)


def warehouse_user_key_check(spark: SparkSession, root: str) -> DataFrame:
    """User ids that repeat (or are null) in the warehouse users table."""
    events, _ = _staged(spark, root)
    return checks.check_primary_key(wh.users(events), "user_id")


def warehouse_artist_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids that repeat (or are null) in the warehouse artists table."""
    return checks.check_primary_key(
        wh.artists(wh.staging_songs(tables.song_catalog(spark, root))), "artist_id"
    )


def warehouse_column_checks(spark: SparkSession, root: str) -> DataFrame:
    """Breach counts of the NOT NULL and width rules on staging and star tables."""
    events, songs = _staged(spark, root)
    ensure_checkpoint_dir(spark)
    events = events.checkpoint()  # seven tables are checked, and lines are costly to parse
    frames = {"staging_events": events, "staging_songs": songs, **wh.star(events, songs)}
    return wh.column_checks(frames)


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Reset seven tables, stage raw lines and catalog, check, fill the star tables."""
    return wh.load(
        spark, NAMESPACE, tables.raw_log_lines(spark, root), tables.song_catalog(spark, root)
    )


def warehouse_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, which a number with too many digits stops, and count the rows
    that break its declared keys and references."""
    catalog = tables.song_catalog(spark, root)
    wh.load(spark, NAMESPACE, tables.raw_log_lines(spark, root), catalog)
    return wh.constraint_report(spark, NAMESPACE, catalog)
