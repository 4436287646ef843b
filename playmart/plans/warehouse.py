"""Warehouse profile: two staging tables, then five star tables by distinct selects.

Raw log lines are staged with a generated id (lines that are not JSON objects
are set aside), the catalog is staged by column name, and each star table is a
``DISTINCT`` over staging.  Keys are not enforced: a user repeats when a
level or name changes, an artist when its attributes vary.  Column rules
(not null, byte widths, digits) are counted and stop a load before its tables
come into use; repeated keys and missing parents are only reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import time as tf
from playmart.operators import checks, joins
from playmart.operators.checks import ColumnRule
from playmart.sinks import catalog as tables_sink
from playmart.sources import json_lines

STAR_TABLES = ("songplay", "users", "songs", "artists", "time")

# Declared columns of the seven tables, in creation order.
TABLES = {
    "staging_events": schemas.STAGING_EVENTS,
    "staging_songs": schemas.STAGING_SONGS,
    "songplay": schemas.WH_SONGPLAY,
    "users": schemas.WH_USERS,
    "songs": schemas.WH_SONGS,
    "artists": schemas.WH_ARTISTS,
    "time": schemas.WH_TIME,
}

# Column rules of the warehouse tables: NOT NULL columns and VARCHAR widths in UTF-8 bytes.
COLUMN_RULES = {
    "staging_events": [
        ColumnRule("auth", "max_bytes", 15),
        ColumnRule("firstName", "max_bytes", 255),
        ColumnRule("gender", "max_bytes", 5),
        ColumnRule("level", "max_bytes", 50),
        ColumnRule("method", "max_bytes", 6),
        ColumnRule("userId", "max_bytes", 50),
    ],
    "staging_songs": [
        ColumnRule("artist_id", "max_bytes", 100),
        ColumnRule("song_id", "max_bytes", 100),
    ],
    "songplay": [
        ColumnRule("songplay_id", "not_null"),
        ColumnRule("user_id", "max_bytes", 50),
        ColumnRule("level", "max_bytes", 10),
        ColumnRule("song_id", "max_bytes", 18),
        ColumnRule("artist_id", "max_bytes", 18),
    ],
    "users": [
        ColumnRule("user_id", "not_null"),
        ColumnRule("first_name", "max_bytes", 25),
        ColumnRule("last_name", "max_bytes", 25),
        ColumnRule("gender", "max_bytes", 5),
        ColumnRule("level", "max_bytes", 10),
    ],
    "songs": [
        ColumnRule("song_id", "not_null"),
        ColumnRule("song_id", "max_bytes", 18),
        ColumnRule("artist_id", "max_bytes", 18),
    ],
    "artists": [
        ColumnRule("artist_id", "not_null"),
        ColumnRule("artist_id", "max_bytes", 18),
    ],
    "time": [
        *[ColumnRule(c, "not_null") for c in ("start_time", "hour", "day", "week", "month", "year", "weekday")],
        ColumnRule("weekday", "max_bytes", 9),
    ],
}


# Digits that the number columns hold before the decimal point.
DIGIT_RULES = {
    "staging_events": [ColumnRule("status", "digits", 3)],
    "staging_songs": [ColumnRule("year", "digits", 4)],
    "songs": [ColumnRule("year", "digits", 4)],
    "time": [*[ColumnRule(c, "digits", 2) for c in ("hour", "day", "week", "month")], ColumnRule("year", "digits", 4)],
}

# Declared keys, and references as (table, column, parent table), none of them enforced.
KEYS = {
    "staging_events": "id", "staging_songs": "song_id", "songplay": "songplay_id",
    "users": "user_id", "songs": "song_id", "artists": "artist_id",
}
REFERENCES = (("songplay", "user_id", "users"), ("songplay", "song_id", "songs"), ("songplay", "artist_id", "artists"))


def staging_events(raw_lines: DataFrame, paths: Sequence[json_lines.Path] | None = None) -> DataFrame:
    """Typed events of every line that is one JSON object, with a unique id.

    Producers that name or nest the fields differently are read by ``paths``, one
    per staging column after the id.
    """
    return json_lines.staging_events(raw_lines, paths)


def staging_songs(catalog: DataFrame) -> DataFrame:
    """Every catalog record, repeats included, in the staging column types."""
    return catalog.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STAGING_SONGS.fields]
    )


def songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Events of any page matched to staged songs on artist name and title.

    One row per event and distinct (song_id, artist_id) among its matches; the
    event id is the songplay id.
    """
    matched = joins.match_title_artist(events, songs)
    return matched.select(
        F.col("id").alias("songplay_id"),
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def users(events: DataFrame) -> DataFrame:
    """Distinct user tuples over all events with a user id ('' included)."""
    return (
        events.filter(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song tuples with a song id."""
    return (
        staged_songs.filter(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist tuples with an artist id, coordinates at full precision."""
    return (
        staged_songs.filter(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def time_parts(events: DataFrame) -> DataFrame:
    """One row per distinct event instant of any page, with its parts as whole numbers."""
    t = F.col("start_time")
    return (
        events.filter(F.col("ts").isNotNull())
        .select(F.col("ts").alias("start_time"))
        .distinct()
        .select(
            "start_time",
            tf.hour(t).alias("hour"),
            tf.day(t).alias("day"),
            tf.iso_week(t).alias("week"),
            tf.month(t).alias("month"),
            tf.calendar_year(t).alias("year"),
            tf.weekday_sunday0(t).alias("weekday"),
        )
    )


def time(events: DataFrame) -> DataFrame:
    """One row per distinct event instant of any page, weekday Sunday '0'."""
    return time_parts(events).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WH_TIME.fields])


def star(events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """The five star tables from the two staging tables."""
    return {
        "songplay": songplays(events, staged_songs),
        "users": users(events),
        "songs": songs(staged_songs),
        "artists": artists(staged_songs),
        "time": time(events),
    }


def column_checks(frames: dict[str, DataFrame]) -> DataFrame:
    """Breach counts of every column rule on the given tables, zero counts included."""
    out = None
    for table, rules in COLUMN_RULES.items():
        if table not in frames:
            continue
        counted = checks.check_columns(frames[table], table, rules)
        out = counted if out is None else out.unionByName(counted)
    return out


def key_reports(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Repeated or null keys of users and artists (reported, not enforced)."""
    return {
        "users": checks.check_primary_key(frames["users"], "user_id"),
        "artists": checks.check_primary_key(frames["artists"], "artist_id"),
    }


KEY_REPORT = schemas.struct(("table_name", schemas.S), ("key_value", schemas.S), ("occurrences", schemas.L))


def key_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Repeated or null user and artist ids in one table; the load goes on, as the
    warehouse does not enforce these keys."""
    reports = key_reports(frames)
    users, artists = (
        reports[table].select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences")
        for table, key in (("users", "user_id"), ("artists", "artist_id"))
    )
    return users.unionByName(artists)


def digit_checks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Breach counts of the digit rules, on values as they are before the columns' types cut them."""
    staged = catalog.select(*schemas.STAGING_SONGS.fieldNames())
    frames = {"staging_events": events, "staging_songs": staged, "songs": songs(staged), "time": time_parts(events)}
    out = None
    for table, rules in DIGIT_RULES.items():
        counted = checks.check_columns(frames[table], table, rules)
        out = counted if out is None else out.unionByName(counted)
    return out


def constraint_report(spark: SparkSession, db: str, catalog: DataFrame) -> DataFrame:
    """Rows of the loaded tables that break a declared key, reference or digit limit.

    One row per constraint, zero counts included: ``table_name``, ``column_name``,
    ``rule`` and ``breaches``.  All rows of a repeated key count.
    """
    frames = {name: spark.table(f"`{db}`.`{name}`") for name in TABLES}

    def counted(rows: DataFrame, breaches: Column, table: str, column: str, rule: str) -> DataFrame:
        return rows.agg(F.coalesce(breaches, F.lit(0)).alias("breaches")).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "breaches")

    out = digit_checks(frames["staging_events"], catalog).select("table_name", "column_name", "rule", "breaches")
    for table, key in KEYS.items():
        out = out.unionByName(counted(checks.check_primary_key(frames[table], key), F.sum("occurrences"), table, key, "primary_key"))
    for table, key, parent in REFERENCES:
        orphans = checks.check_foreign_key(frames[table], frames[parent], key)
        out = out.unionByName(counted(orphans, F.count(F.lit(1)), table, key, "foreign_key"))
    return out


def load(spark: SparkSession, db: str, raw_lines: DataFrame, catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Stage lines and catalog, build the star from what was staged, check, then switch to the new tables.

    Lines that are not JSON objects go to ``<db>.quarantine``; with ``strict`` any
    such line stops the load.  So does a column that breaks its NOT NULL, width or
    digit rule.  Repeated or null keys are recorded in ``<db>.key_report``.  All
    tables are written beside those in use, so a load that fails or breaks off leaves
    the tables of the load before.  Returns (table_name, row_count).
    """
    bad = json_lines.quarantine(raw_lines)
    if strict:
        json_lines.require_clean(bad)
    new = tables_sink.NewTables(spark, db, {**TABLES, "quarantine": schemas.RAW_LINES, "key_report": KEY_REPORT})
    new.fill("quarantine", bad)
    events = new.fill("staging_events", staging_events(raw_lines))
    stop_on_breach(digit_checks(events, catalog))
    fill_star(new, events, new.fill("staging_songs", staging_songs(catalog)))
    new.switch()
    return tables_sink.table_counts(spark, db, list(TABLES))


def stop_on_breach(counts: DataFrame) -> None:
    """Stop when a column holds a value that its rule forbids."""
    checks.raise_if_any(counts.filter(F.col("breaches") > 0), "warehouse column rule broken")


def fill_star(new: tables_sink.NewTables, events: DataFrame, staged_songs: DataFrame) -> None:
    """Write the star tables and the key report from stored staging tables; the rules are checked on what was written."""
    frames = {name: new.fill(name, df) for name, df in star(events, staged_songs).items()}
    stop_on_breach(column_checks({"staging_events": events, "staging_songs": staged_songs, **frames}))
    new.fill("key_report", key_report(frames))


def rebuild_from_staging(spark: SparkSession, db: str) -> DataFrame:
    """Build the five star tables anew from the kept staging tables and switch to them when they pass the checks."""
    new = tables_sink.NewTables(spark, db, {**{name: TABLES[name] for name in STAR_TABLES}, "key_report": KEY_REPORT})
    fill_star(new, spark.table(f"`{db}`.`staging_events`"), spark.table(f"`{db}`.`staging_songs`"))
    new.switch()
    return tables_sink.table_counts(spark, db, list(STAR_TABLES))
