"""Relational profile: a five-table star schema with enforced keys.

Dimensions keep the first record per key in arrival order; every play becomes
one fact, numbered 1, 2, 3 ... in arrival order, with the ids of its exact
catalog match or nulls.  Times are epoch seconds (rounded) plus calendar
parts of the unrounded instant, weekday Monday '0'.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import casts, ids
from playmart.functions import time as tf
from playmart.operators import checks, filters, joins, keys
from playmart.session import ensure_checkpoint_dir, keep
from playmart.sinks import catalog as tables_sink
from playmart.sinks import files
from playmart.sources import files as file_scans


def songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id from its first catalog record."""
    first = keys.first_per_key(
        catalog, ["song_id"], filters.CATALOG_ORDER, ["title", "artist_id", "year", "duration"]
    )
    return first.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration"
    )


def artists(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from its first catalog record; coordinates as whole numbers."""
    first = keys.first_per_key(
        catalog,
        ["artist_id"],
        filters.CATALOG_ORDER,
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        casts.round_to_int("artist_latitude").alias("latitude"),
        casts.round_to_int("artist_longitude").alias("longitude"),
    )


def user_rows(log: DataFrame) -> DataFrame:
    """Users as seen on each play of a logged-in user, with the arrival order kept."""
    return filters.known_user(filters.plays(log)).select(
        casts.text_to_long("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *filters.LOG_ORDER,
    )


def users(log: DataFrame) -> DataFrame:
    """One row per user id among plays, as of the user's first play."""
    return keys.first_per_key(
        user_rows(log), ["user_id"], filters.LOG_ORDER, ["first_name", "last_name", "gender", "level"]
    )


def users_insert_ignore(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Add users first seen in ``log`` to ``stored``; stored rows never change."""
    return keys.insert_ignore(stored, user_rows(log), ["user_id"], filters.LOG_ORDER)


def time(log: DataFrame) -> DataFrame:
    """One row per play: rounded epoch seconds, calendar parts of the exact instant."""
    t = tf.utc_timestamp("ts")
    parts = tf.calendar_parts(t)
    return filters.plays(log).select(
        tf.epoch_seconds("ts").alias("start_time"),
        *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
        tf.weekday_monday0(t).alias("weekday"),
    )


def songplays(log: DataFrame, catalog: DataFrame, first_id: int = 1) -> DataFrame:
    """One fact per play, numbered from ``first_id`` in arrival order.

    Plays are matched against the loaded dimensions, so a song counts under
    its first record and an artist under its first-seen name.
    """
    return match_songplays(log, songs(catalog), artists(catalog), first_id)


def match_songplays(log: DataFrame, songs: DataFrame, artists: DataFrame, first_id: int = 1) -> DataFrame:
    """The facts of ``songplays`` from dimensions that are already there.  Plays get
    their numbers before the song lookup, which then runs once."""
    numbered = ids.line_id(fact_inputs(filters.plays(log)), *filters.LOG_ORDER, "songplay_id", start=first_id)
    return shape_songplays(joins.lookup_songs(numbered, songs, artists))


def play_totals(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays, listeners and sessions by month, level, gender and artist, with all subtotals.

    One row per subset of the four attributes and combination of its values:
    ``split_by`` names the subset, attributes outside it are null, and inside it null
    is a value like any other.  Counts are exact.  Plays are first added up per user and
    session and stored.  The subsets of one listener, or of one session, are then found in one
    place, so only counts are exchanged and no task gets more than its share.
    """
    facts = joins.lookup_songs(fact_inputs(filters.plays(log)), songs(catalog), artists(catalog))
    facts = shape_songplays(facts.withColumn("songplay_id", F.lit(None).cast("long")))
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("start_time") / 86400).cast("int")), "month")
    sums = facts.groupBy(month.alias("month"), "level", "artist_id", "user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    genders = users(log).select(F.col("user_id").alias("known_id"), "gender")
    described = keep(sums.join(genders, F.col("user_id") == F.col("known_id"), "left").drop("known_id"), "play-sums")

    attributes = ["month", "level", "gender", "artist_id"]
    subsets = [[a for a in attributes if a not in left_out] for n in range(len(attributes) + 1) for left_out in combinations(attributes, n)]
    groups = F.inline(F.array(*[
        F.struct(F.lit(",".join(s)).alias("split_by"), *[F.when(F.lit(a in s), F.col(a)).alias(a) for a in attributes]) for s in subsets
    ]))

    def different(key: str) -> DataFrame:
        one_each = described.where(F.col(key).isNotNull()).select(key, *attributes).distinct().repartition(key)
        return one_each.select(key, groups).distinct().groupBy("split_by", *attributes).agg(F.count(F.lit(1)).alias(key))

    plays = described.groupBy(*attributes).agg(F.sum("n").alias("n")).select("n", groups)
    counts = plays.unionByName(different("user_id"), True).unionByName(different("session_id"), True)
    return counts.groupBy("split_by", *attributes).agg(
        F.sum("n").alias("plays"), F.coalesce(F.sum("user_id"), F.lit(0)).alias("listeners"), F.coalesce(F.sum("session_id"), F.lit(0)).alias("sessions")
    )


def fact_inputs(plays: DataFrame) -> DataFrame:
    """Only the play columns a fact needs, the lookup keys and the arrival order."""
    return plays.select(
        *filters.LOG_ORDER, "song", "artist", "length", "ts", "userId", "level", "sessionId",
        "location", "userAgent",
    )


def shape_songplays(numbered: DataFrame) -> DataFrame:
    """Fact columns of numbered, matched plays."""
    return numbered.select(
        "songplay_id",
        tf.epoch_seconds("ts").alias("start_time"),
        casts.text_to_long("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def next_songplay_id(stored: DataFrame) -> int:
    """One past the largest stored songplay_id (1 for an empty table)."""
    top = stored.agg(F.max("songplay_id").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def songplays_append(stored: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored facts unchanged, plus the log's plays numbered after the stored maximum."""
    new = songplays(log, catalog, first_id=next_songplay_id(stored))
    return stored.unionByName(new)


def find_song(catalog: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Song and artist ids of the loaded songs matching one play exactly."""
    return joins.find_song(songs(catalog), artists(catalog), title, name, duration)


# The five star tables, parents before children, with their declared columns.
TABLES = {
    "users": schemas.REL_USERS,
    "artists": schemas.REL_ARTISTS,
    "songs": schemas.REL_SONGS,
    "time": schemas.REL_TIME,
    "songplay": schemas.REL_SONGPLAY,
}


def star_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Every key and reference breach of the star tables, as (rule, value) rows."""
    parts = []
    for table, key in (("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id")):
        bad = checks.check_primary_key(frames[table], key)
        parts.append(bad.select(F.lit(f"{table}.{key} repeated or null").alias("rule"),
                                F.col(key).cast("string").alias("value")))
    refs = (
        ("songplay", "song_id", "songs"),
        ("songplay", "artist_id", "artists"),
        ("songplay", "user_id", "users"),
        ("songs", "artist_id", "artists"),
    )
    for child, key, parent in refs:
        orphans = checks.check_foreign_key(frames[child], frames[parent], key)
        parts.append(orphans.select(F.lit(f"{child}.{key} has no row in {parent}").alias("rule"),
                                    F.col(key).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_star(frames: dict[str, DataFrame]) -> None:
    """Stop before any write when a key is null or repeated, or a reference has no parent."""
    checks.raise_if_any(star_violations(frames), "relational star check failed")


def load(spark: SparkSession, db: str, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Write the five tables beside those in use, check keys and references, then switch.

    Each table is computed once: facts look their songs up in the dimensions as
    written, and the checks read what was written.  A load that fails or breaks off
    leaves the tables of the load before with all their rows.

    Returns (table_name, row_count) read from the new tables.
    """
    new = tables_sink.NewTables(spark, db, TABLES)
    frames = {"users": new.fill("users", users(log)), "artists": new.fill("artists", artists(catalog)), "songs": new.fill("songs", songs(catalog))}
    frames["time"] = new.fill("time", time(log))
    frames["songplay"] = new.fill("songplay", match_songplays(log, frames["songs"], frames["artists"]))
    check_star(frames)
    new.switch()
    return tables_sink.table_counts(spark, db, list(TABLES))


def load_from_files(spark: SparkSession, db: str, catalog_root: str, log_root: str) -> DataFrame:
    """Load the star from the ``.json`` files at any depth under two folders.

    Catalog files hold one record each, log files one event a line.  Arrival order
    is the path of a file, then the line.  The log is read into the shared folder
    first, so a line that is not one JSON object stops the job, naming file and line,
    before any table is written.  Each catalog file is opened once.  Returns the fact table.
    """
    ensure_checkpoint_dir(spark)
    log = file_scans.scan_json_lines(spark, log_root).checkpoint()
    # Many tasks read the small files; their rows are gathered, so that not each task writes a file.
    catalog = keep(file_scans.scan_json_documents(spark, catalog_root).hint("rebalance"), "catalog")
    load(spark, db, catalog, log)
    return spark.table(f"`{db}`.`songplay`")


def reload_with_changes(spark: SparkSession, db: str, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Reload the star while the users table in use can still be read, and compare the two.

    Returns one row per user whose row differs: ``user_id``, ``change`` ('added',
    'removed' or 'changed'), and every other column as it was (``old_``) and is (``new_``).
    """

    def users_now(prefix: str) -> DataFrame:
        files_now = spark.read.schema(schemas.REL_USERS).parquet(tables_sink.table_location(spark, db, "users"))
        return files_now.select(*[F.col(c).alias(f"{prefix}{c}") for c in schemas.REL_USERS.fieldNames()])

    old = users_now("old_")
    load(spark, db, catalog, log)
    new = users_now("new_")
    columns = [c for c in schemas.REL_USERS.fieldNames() if c != "user_id"]
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("old_user_id").isNull(), "added").when(F.col("new_user_id").isNull(), "removed").when(~same, "changed")
    both = old.join(new, F.col("old_user_id") == F.col("new_user_id"), "full").withColumn("change", change).where("change is not null")
    return both.select(F.coalesce("old_user_id", "new_user_id").alias("user_id"), "change", *[f"{side}_{c}" for side in ("old", "new") for c in columns])


def rerun_append(
    stored_users: DataFrame, stored_facts: DataFrame, catalog: DataFrame, log: DataFrame, out_root: str
) -> DataFrame:
    """Add a log to tables holding an earlier load, without a reset.

    Users keep their stored rows and gain unseen ids; facts are appended with
    ids after the stored maximum.  Both tables are written to new folders under
    ``out_root`` (never over the tables being read).  Returns row counts.
    """
    spark = catalog.sparkSession
    merged_users = users_insert_ignore(stored_users, log)
    merged_facts = songplays_append(stored_facts, log, catalog)
    files.write_parquet(merged_users, f"{out_root}/users")
    files.write_parquet(merged_facts, f"{out_root}/songplay")
    out = None
    for name, schema in (("users", schemas.REL_USERS), ("songplay", schemas.REL_SONGPLAY)):
        counted = files.read_parquet(spark, f"{out_root}/{name}", schema).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out
