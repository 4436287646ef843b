"""Serving jobs over a folder of tables.

Keyed tables are written to a fresh folder under the shared folder and read
back.  A lookup that starts from the exports needs no table: Spark moves the
filter on the key below the aggregation, so only that key's rows are reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import filters
from playmart.plans import serving
from playmart.session import new_work_dir
from playmart.sinks import files
from playmart.sources import tables

# The user whose session the playlist question asks about.
PLAYLIST_USER = 26
# Buckets of the keyed catalog tables.
LOOKUP_BUCKETS = 64


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return serving.extract(tables.play_log_csv(spark, root))


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    rows = _extract(spark, root)
    out = new_work_dir(spark, "serving")
    serving.store_keyed(serving.BUILDERS[name](rows), f"{out}/{name}", name)
    return serving.read_keyed(spark, f"{out}/{name}", name)


def _first_extract_row(spark: SparkSession, root: str):
    """The first extract row in arrival order (file, then line)."""
    order = F.struct(*filters.LOG_ORDER)
    return _extract(spark, root).agg(F.min_by(F.struct("sessionId", "itemInSession", "song"), order).alias("r")).first()["r"]


def serving_extract(spark: SparkSession, root: str) -> DataFrame:
    """The extract written as fully quoted CSV with a header, and read back as text."""
    out = new_work_dir(spark, "serving")
    files.write_csv_quoted(_extract(spark, root).select(*schemas.EXTRACT_COLUMNS), f"{out}/extract")
    return files.read_csv_text(spark, f"{out}/extract", schemas.EXTRACT)


def extract_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of data rows of the extract (header not counted)."""
    return _extract(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def song_by_session(spark: SparkSession, root: str) -> DataFrame:
    """What played at each session item; stored by session, item ascending."""
    return _stored(spark, root, "song_by_session")


def song_by_user_session(spark: SparkSession, root: str) -> DataFrame:
    """Songs of each user's session with the user's name; stored by (user, session), item descending."""
    return _stored(spark, root, "song_by_user_session")


def user_by_listen(spark: SparkSession, root: str) -> DataFrame:
    """Listeners of each title; stored by title, user id ascending."""
    return _stored(spark, root, "user_by_listen")


def session_item_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Question one, for the session and item of the first extract row."""
    first = _first_extract_row(spark, root)
    table = serving.song_by_session(_extract(spark, root))
    if first is None:
        return table.limit(0).select("artist_name", "song_name", "song_length")
    return serving.session_item(table, int(first["sessionId"]), int(first["itemInSession"]))


def user_session_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Question two, for the playlist user's lowest session id among extract rows."""
    rows = _extract(spark, root)
    session = (
        rows.filter(F.col("userId") == str(PLAYLIST_USER))
        .agg(F.min(F.col("sessionId").cast("long")).alias("s"))
        .first()["s"]
    )
    table = serving.song_by_user_session(rows)
    if session is None:
        return serving.user_session_playlist(table, PLAYLIST_USER, -1)
    return serving.user_session_playlist(table, PLAYLIST_USER, int(session))


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Question three, for the title of the first extract row."""
    first = _first_extract_row(spark, root)
    table = serving.user_by_listen(_extract(spark, root))
    title = "" if first is None else first["song"]
    return serving.song_listeners(table, title)


def serving_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the quoted extract and the three keyed tables; row counts read back."""
    out = new_work_dir(spark, "serving")
    return serving.build(spark, tables.play_log_csv(spark, root), out)


def serving_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Fill the three keyed catalog tables, in which a lookup reads one bucket; row counts read back."""
    return serving.load_tables(spark, "serving_lookups", tables.play_log_csv(spark, root), LOOKUP_BUCKETS)


def serving_merge_stored(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the exported plays into the stored session-item table.

    The merged table goes to a new folder (the stored table is never
    overwritten while it is read) and is read back from there.
    """
    stored = tables.stored_session_items(spark, root)
    incoming = serving.song_by_session(_extract(spark, root))
    merged = serving.merge_session_items(stored, incoming)
    out = new_work_dir(spark, "serving")
    serving.store_keyed(merged, f"{out}/session_items", "song_by_session")
    return serving.read_keyed(spark, f"{out}/session_items", "song_by_session")
