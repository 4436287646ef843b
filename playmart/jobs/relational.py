"""Relational jobs over a folder of tables (``<root>/<table>.parquet``).

Each function takes the session and the folder and returns the result as a
DataFrame; jobs that load tables also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import checks
from playmart.plans import relational as rel
from playmart.session import new_work_dir
from playmart.sources import tables

# Namespace of the relational tables.
NAMESPACE = "relational"


def relational_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: the first catalog record of each song id."""
    return rel.songs(tables.song_catalog(spark, root))


def relational_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: the first catalog record of each artist id, whole-number coordinates."""
    return rel.artists(tables.song_catalog(spark, root))


def relational_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: each user id among plays as of its first play."""
    return rel.users(tables.play_log(spark, root))


def relational_time(spark: SparkSession, root: str) -> DataFrame:
    """Time table: one row per play with rounded seconds and calendar parts."""
    return rel.time(tables.play_log(spark, root))


def relational_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Fact table: every play once, numbered in arrival order, with its exact song match."""
    return rel.songplays(tables.play_log(spark, root), tables.song_catalog(spark, root))


def relational_users_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """Stored users plus users first seen in the log; stored rows win."""
    return rel.users_insert_ignore(tables.stored_users(spark, root), tables.play_log(spark, root))


def relational_songplays_append(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts plus the log's plays numbered after the stored maximum id."""
    return rel.songplays_append(
        tables.stored_songplays(spark, root), tables.play_log(spark, root), tables.song_catalog(spark, root)
    )


def find_song(spark: SparkSession, root: str) -> DataFrame:
    """Look up one play's song: the title, artist and duration of the first catalog
    record (by path) that has a duration, searched in the loaded songs and artists."""
    catalog = tables.song_catalog(spark, root)
    probe = (
        catalog.filter(F.col("duration").isNotNull())
        .agg(F.min_by(F.struct("title", "artist_name", "duration"), F.col("src_path")).alias("p"))
        .first()["p"]
    )
    if probe is None:
        return rel.find_song(catalog, "", "", 0.0).limit(0)
    return rel.find_song(catalog, probe["title"], probe["artist_name"], probe["duration"])


def catalog_song_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Song ids that repeat in the catalog, or are null, with their number of rows."""
    return checks.check_primary_key(tables.song_catalog(spark, root), "song_id")


def song_artist_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Relational songs whose artist id has no relational artist."""
    catalog = tables.song_catalog(spark, root)
    return checks.check_foreign_key(rel.songs(catalog), rel.artists(catalog), "artist_id").select(
        "song_id", "artist_id"
    )


def songplay_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts whose user, song or artist reference has no parent row."""
    facts = tables.stored_songplays(spark, root)
    users = tables.stored_users(spark, root)
    catalog = tables.song_catalog(spark, root)
    parents = [
        ("user_id", users, "user_id"),
        ("song_id", catalog, "song_id"),
        ("artist_id", catalog, "artist_id"),
    ]
    out = None
    for column, parent, parent_key in parents:
        broken = checks.check_foreign_key(facts, parent, column, parent_key).select(
            "songplay_id",
            F.lit(column).alias("ref_column"),
            F.col(column).cast("string").alias("ref_value"),
        )
        out = broken if out is None else out.unionByName(broken)
    return out


def relational_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Reset and load the five relational tables from the catalog and the log,
    checking keys and references before anything is written."""
    return rel.load(spark, NAMESPACE, tables.song_catalog(spark, root), tables.play_log(spark, root))


def relational_rerun_append(spark: SparkSession, root: str) -> DataFrame:
    """Add the log to the stored users and songplay tables of an earlier load."""
    return rel.rerun_append(
        tables.stored_users(spark, root),
        tables.stored_songplays(spark, root),
        tables.song_catalog(spark, root),
        tables.play_log(spark, root),
        new_work_dir(spark, "relational-rerun"),
    )


def star_play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and sessions of the facts by four attributes, with all subtotals."""
    return rel.play_totals(tables.play_log(spark, root), tables.song_catalog(spark, root))


__all__ = [
    "star_play_totals",
    "relational_star_load",
    "relational_rerun_append",
    "relational_songs",
    "relational_artists",
    "relational_users",
    "relational_time",
    "relational_songplays",
    "relational_users_insert_ignore",
    "relational_songplays_append",
    "find_song",
    "catalog_song_key_check",
    "song_artist_reference_check",
    "songplay_reference_check",
]
