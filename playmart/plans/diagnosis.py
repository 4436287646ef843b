"""Reports that explain the inputs: late events, conflicting catalog records, unmatched plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.operators import filters, joins
from playmart.plans import relational as rel


def late_event_report(log: DataFrame) -> DataFrame:
    """Log lines whose event is of an earlier day than their file, by log day and days of lateness.

    The log day is the date in the file's name; a line delivered twice counts once.
    """
    log_day = F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    lines = log.select(*filters.LOG_ORDER, log_day.alias("log_day"), F.datediff(log_day, F.to_date(tf.utc_timestamp("ts"))).alias("days_late"))
    return lines.where("days_late > 0").distinct().groupBy("log_day", "days_late").agg(F.count(F.lit(1)).alias("events"))


def catalog_record_conflicts(catalog: DataFrame) -> DataFrame:
    """Every version of the songs whose records disagree on duration or year, in order of arrival.

    Version 1 is the one that a load keeping the first record takes.  Records
    without a song id are left out.
    """
    versions = catalog.where("song_id is not null").groupBy("song_id", "duration", "year").agg(F.min("src_path").alias("src_path"))
    song = Window.partitionBy("song_id")
    return (
        versions.withColumn("version", F.row_number().over(song.orderBy("src_path")))
        .withColumn("_versions", F.count(F.lit(1)).over(song))
        .where("_versions > 1")
        .select("song_id", "version", "duration", "year", "src_path")
    )


def _plain(text: str) -> Column:
    """Text without regard to case and to spaces at either end."""
    return F.lower(F.trim(text))


def unmatched_play_causes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays for which the relational load finds no song, by artist and title, with the cause.

    The cause is the first that holds: ``unnamed`` (no artist or title),
    ``length`` (a song differs in length alone), ``spelling`` (one would fit but
    for case or outer spaces), ``title`` (the artist is known), ``artist``.
    ``near_song_id`` is the lowest id that fits ``length`` or ``spelling``.
    Plays are counted before any join, so a hot title joins as one row.
    """
    songs, artists = rel.songs(catalog), rel.artists(catalog)
    played = filters.plays(log).groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    missed = joins.lookup_songs(played, songs, artists).where("song_id is null").groupBy("artist", "song").agg(F.sum("plays").alias("plays"))

    known = joins.song_keys(songs, artists)
    same = known.groupBy(F.col("artist_name").alias("_artist"), F.col("title").alias("_song")).agg(
        F.min("song_id").alias("_same_id"), F.lit(True).alias("_same")
    )
    alike = known.groupBy(_plain("artist_name").alias("_plain_artist"), _plain("title").alias("_plain_song")).agg(
        F.min("song_id").alias("_alike_id"), F.lit(True).alias("_alike")
    )
    names = artists.select(_plain("name").alias("_name")).where("_name is not null").distinct()
    joined = (
        missed.join(same, (F.col("artist") == F.col("_artist")) & (F.col("song") == F.col("_song")), "left")
        .join(alike, (_plain("artist") == F.col("_plain_artist")) & (_plain("song") == F.col("_plain_song")), "left")
        .join(names, _plain("artist") == F.col("_name"), "left")
    )
    cause = (
        F.when(F.col("artist").isNull() | F.col("song").isNull(), "unnamed")
        .when(F.col("_same"), "length")
        .when(F.col("_alike"), "spelling")
        .when(F.col("_name").isNotNull(), "title")
        .otherwise("artist")
    )
    near = F.when(F.col("_same"), F.col("_same_id")).when(F.col("_alike"), F.col("_alike_id"))
    return joined.select("artist", "song", "plays", cause.alias("cause"), near.alias("near_song_id"))
