"""Matching plays to catalog songs, in the three ways the profiles do it.

All are equi-joins; null keys never match.  The catalog side is reduced before
the join wherever the profile allows, so the large play side is never
multiplied by repeated catalog records.  No side is forced to broadcast:
adaptive execution broadcasts the catalog side only when its measured size is
under the broadcast threshold, and splits skewed play partitions (popular
songs and artists) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def song_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist name, duration) of each song, with its song and artist ids.

    ``songs`` has song_id, title, artist_id, duration; ``artists`` has
    artist_id and name.
    """
    names = artists.select("artist_id", F.col("name").alias("artist_name"))
    return songs.select("song_id", "title", "artist_id", "duration").join(names, "artist_id", "inner")


def find_song(songs: DataFrame, artists: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Song and artist ids of every song with exactly this title, artist name and duration."""
    keys = song_keys(songs, artists)
    return keys.filter(
        (F.col("title") == F.lit(title))
        & (F.col("artist_name") == F.lit(name))
        & (F.col("duration") == F.lit(float(duration)).cast("double"))
    ).select("song_id", "artist_id")


def lowest_song_per_key(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per (title, artist name, duration): the lowest song_id and its artist_id."""
    keys = song_keys(songs, artists).filter(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    )
    return (
        keys.groupBy("title", "artist_name", "duration")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select("title", "artist_name", "duration", "_m.song_id", "_m.artist_id")
    )


def lookup_songs(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play once, with song_id and artist_id of its exact match or nulls.

    A play matches on song = title, artist = the artist's name and
    length = duration, all exact.  With several matching songs the lowest
    song_id wins, so the number of plays never changes.
    """
    lookup = lowest_song_per_key(songs, artists)
    cond = (
        (plays["song"] == lookup["title"])
        & (plays["artist"] == lookup["artist_name"])
        & (plays["length"] == lookup["duration"])
    )
    return plays.join(lookup, cond, "left").drop("title", "artist_name", "duration")


def match_title_artist(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Events joined to each distinct (song_id, artist_id) with the same title and artist name.

    Duration is ignored and unmatched events drop out.  The song side is made
    distinct first, so repeated catalog records never repeat an event.
    """
    candidates = songs.select(
        F.col("artist_name").alias("_artist_name"),
        F.col("title").alias("_title"),
        "song_id",
        "artist_id",
    ).distinct()
    cond = (events["artist"] == candidates["_artist_name"]) & (events["song"] == candidates["_title"])
    return events.join(candidates, cond, "inner").drop("_artist_name", "_title")


#: Tasks that can share the plays of one artist in one group.
SHARES = 16


def match_artist(plays: DataFrame, records: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Each play joined to every catalog record whose artist_name equals its artist.

    A play is credited to every song of its artist; plays of unknown artists
    drop out.  The output grows with plays x songs per artist and can be many times
    the input, so it should need no shuffle or sort of its own: rows come out ordered
    by the play columns ``groups``, ready to be written by them, and the plays of one
    artist are shared by several tasks, each of which gets the artist's records.
    """
    share = F.pmod(F.xxhash64(*plays.columns), F.lit(SHARES)).cast("int")
    shared = plays.withColumn("_share", share)
    keys = [*groups, "_share", "artist"]
    wanted = shared.select(*[F.col(c).alias(f"_of_{c}") for c in keys]).distinct()
    named = records.select(F.col("artist_name").alias("_artist_name"), "song_id", "artist_id")
    side = wanted.join(named, F.col("_of_artist") == F.col("_artist_name")).drop("_artist_name")
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_of_{c}") for c in keys])
    return shared.join(side.hint("merge"), same, "inner").drop("_share", *[f"_of_{c}" for c in keys])
