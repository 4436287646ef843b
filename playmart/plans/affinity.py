"""Songs that are played together, and what to recommend from them.

Songs are numbered in the order of artist and title, so that everything between the
first and the last step moves numbers and ties are settled by them.  Counting all pairs
of songs in a session would cost the square of its length.  Two facts avoid that:

* Songs that share one session only can't be among each other's first ``most`` unless
  few others of that session come before them in order, so only its first songs are paired.
* Songs found in the same long sessions share those with every other song alike.  Long
  sessions are therefore compared once per such kind of song, and only the first
  songs of a kind can lead a list.  The work grows with the kinds, not with the songs.

What goes with a song, or with a user, is sent to one place as a list per session or song
and taken apart and counted there, so a pair costs a few bytes on its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import casts, ids
from playmart.operators import filters
from playmart.session import keep

#: Sessions with more different songs than this are compared by kinds of songs.
LONG_SESSION = 200
#: List entries that one task takes apart and counts, about.
ENTRIES_PER_TASK = 4_000_000


def _first_ranks(rows: DataFrame, key: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each key with their ``rank``; Spark drops later ones before the shuffle."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def _song_plays(log: DataFrame) -> DataFrame:
    """Plays that name artist and song."""
    return filters.not_null(filters.plays(log), "artist", "song")


def _heard(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every song with its number ``id``, and the songs of each session and user, stored.

    A song is heard ``often`` when more than one session has it.
    """
    plays = _song_plays(log).select(F.col("sessionId").alias("session"), F.col("userId").alias("user"), "artist", "song")
    plays = keep(plays.distinct(), "heard")
    named = F.count("session")
    often = F.coalesce(F.min("session") < F.max("session"), F.lit(False)) | ((named > 0) & (named < F.count(F.lit(1))))
    songs = ids.sequential_id(plays.groupBy("artist", "song").agg(often.alias("often")), ["artist", "song"], "id")
    return songs, keep(plays.join(songs, ["artist", "song"]).select("session", "user", "id", "often"), "listed")


def _gathered(lists: DataFrame, key: str, entries: int) -> DataFrame:
    """Lists of one ``key`` in one place, with as many tasks as their ``entries`` need."""
    return lists.repartition(1 + entries // ENTRIES_PER_TASK, key)


def _long_session_leaders(listed: DataFrame, most: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the long sessions say: each song's kind, the sessions that two kinds share, and the songs that lead each kind's list."""
    places = listed.groupBy("id").agg(F.sort_array(F.collect_set("session")).alias("places"))
    kinds = places.groupBy("places").agg(F.min("id").alias("kind")).checkpoint()
    members = places.join(kinds, "places").select("id", "kind").checkpoint()
    at = kinds.select("kind", F.explode("places").alias("session"))
    other = at.withColumnRenamed("kind", "with_kind")
    shared = at.join(other, "session").groupBy("kind", "with_kind").agg(F.count(F.lit(1)).alias("shared"))
    shared = keep(shared, "shared")
    # One more than asked for, as a song may find itself among them.
    first = _first_ranks(members, "kind", [F.col("id")], most + 1).select(F.col("kind").alias("with_kind"), F.col("id").alias("with_id"))
    leaders = _first_ranks(shared.join(first, "with_kind"), "kind", [F.desc("shared"), F.col("with_id")], most + 1)
    return members, shared, leaders.select("kind", "with_kind", "with_id")


def _partners(listed: DataFrame, most: int, long_session: int) -> DataFrame:
    """The first ``most`` partners of each song: id, with_id, sessions and rank."""
    sizes = listed.groupBy("session").count()
    long = sizes.where(F.col("count") > long_session).select("session")
    members, shared, leaders = _long_session_leaders(listed.join(long, "session", "left_semi"), most)

    short = listed.join(long, "session", "left_anti").join(members, "id", "left")
    lists = short.groupBy("session").agg(F.sort_array(F.collect_set(F.struct("id", "often", "kind"))).alias("songs"))
    last = F.element_at("songs", F.least(F.size("songs"), F.lit(most + 1)))["id"]

    def counted(b: Column) -> Column:
        return (b["id"] != F.col("a.id")) & ((b["often"] & F.col("a.often")) | (b["id"] <= F.col("last")))

    # Few songs have a kind, so a list of kinds is sent only where one of them has.
    kinds = F.when(F.exists("b", lambda b: b["kind"].isNotNull()), F.col("b.kind"))
    near = (
        lists.where(F.size("songs") > 1)
        .select(F.explode("songs").alias("a"), "songs", last.alias("last"))
        .select("a", F.filter("songs", counted).alias("b"))
        .select("a.id", "a.kind", F.col("b.id").alias("with_ids"), kinds.alias("with_kinds"), F.lit(1).alias("near"))
    )
    far = members.join(leaders, "kind").where("id <> with_id").select(
        "id", "kind", F.array("with_id").alias("with_ids"), F.array("with_kind").alias("with_kinds"), F.lit(0).alias("near")
    )
    entries = sizes.where(F.col("count") <= long_session).agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    partner = F.posexplode("with_ids").alias("at", "with_id")
    pairs = _gathered(near.unionByName(far), "id", entries).select("id", "kind", "with_kinds", "near", partner)
    pairs = pairs.withColumn("with_kind", F.get("with_kinds", F.col("at"))).groupBy("id", "kind", "with_id", "with_kind").agg(F.sum("near").alias("near"))
    counts = pairs.join(shared, ["kind", "with_kind"], "left").select(
        "id", "with_id", (F.col("near") + F.coalesce("shared", F.lit(0))).alias("sessions")
    )
    return _first_ranks(counts, "id", [F.desc("sessions"), F.col("with_id")], most)


def _named(songs: DataFrame, id_col: str, artist: str, song: str) -> DataFrame:
    return songs.select(F.col("id").alias(id_col), F.col("artist").alias(artist), F.col("song").alias(song))


def songs_played_together(log: DataFrame, most: int = 10, long_session: int = LONG_SESSION) -> DataFrame:
    """For every song the ``most`` songs that share most sessions with it.

    Repeats within a session count once; ties go by artist, then song.  The
    result is the same for every ``long_session``.
    """
    songs, listed = _heard(log)
    partners = _partners(listed, most, long_session)
    return (
        partners.join(_named(songs, "id", "artist", "song"), "id")
        .join(_named(songs, "with_id", "with_artist", "with_song"), "with_id")
        .select("artist", "song", "rank", "with_artist", "with_song", "sessions")
    )


def recommended_songs(log: DataFrame, most: int = 10, long_session: int = LONG_SESSION) -> DataFrame:
    """For every user the ``most`` unplayed songs that go best with those they played.

    A song's score is the number of sessions it shares with each known song that
    has it among its own partners, summed over these.
    """
    songs, listed = _heard(log)
    partners = _partners(listed, most, long_session)
    lists = partners.groupBy("id").agg(F.collect_list(F.struct("with_id", "sessions")).alias("with"))
    users = filters.known_user(listed.withColumnRenamed("user", "userId"))
    # A merge leaves the rows of one song side by side, so that their equal lists are sent in little space.
    known = users.select(casts.text_to_long("userId").alias("user_id"), "id").distinct().join(lists.hint("merge"), "id")
    # A song without partners is nobody's partner, so it needn't be ruled out.
    offers = _gathered(known.select("user_id", "id", "with.with_id", "with.sessions"), "user_id", listed.count() * (most + 1))
    own = F.struct(F.col("id"), F.lit(None).cast("long").alias("sessions"))
    others = F.zip_with("with_id", "sessions", lambda i, n: F.struct(i.alias("id"), n.alias("sessions")))
    scores = (
        offers.select("user_id", F.inline(F.concat(F.array(own), others)))
        .groupBy("user_id", "id").agg(F.sum("sessions").alias("score"), F.bool_or(F.col("sessions").isNull()).alias("played"))
    )
    unplayed = scores.where("not played")
    best = _first_ranks(unplayed, "user_id", [F.desc("score"), F.col("id")], most)
    return best.join(_named(songs, "id", "artist", "song"), "id").select("user_id", "rank", "artist", "song", "score")
