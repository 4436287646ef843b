"""Serving profile: a flat extract of the CSV exports and three query-keyed tables.

Each keyed table answers one question by its key: what played at a session
item, what a user played in a session (newest item first), and who listened
to a title.  When a key repeats, the last row in arrival order wins, as an
insert on an existing primary key would replace the row.  Tables are stored
grouped by their partition key and sorted by their clustering columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import casts
from playmart.operators import filters, keys
from playmart.session import ensure_checkpoint_dir
from playmart.sinks import catalog as tables_sink
from playmart.sinks import files, keyed
from playmart.sinks.keyed import KeyLayout


def extract(csv_rows: DataFrame) -> DataFrame:
    """Rows that name an artist (any page), the eleven extract columns plus arrival order."""
    return filters.has_artist(csv_rows).select(*filters.LOG_ORDER, *schemas.EXTRACT_COLUMNS)


def song_by_session(extract_rows: DataFrame) -> DataFrame:
    """One row per (session, item): artist, song and length as a 32-bit float."""
    rows = extract_rows.select(
        casts.text_to_long("sessionId").alias("session_id"),
        casts.text_to_long("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_name"),
        casts.text_to_float32("length").alias("song_length"),
        *filters.LOG_ORDER,
    )
    picked = keys.last_per_key(
        rows, ["session_id", "item_in_session"], filters.LOG_ORDER,
        ["artist_name", "song_name", "song_length"],
    )
    return picked.select(*schemas.SONG_BY_SESSION.fieldNames())


def song_by_user_session(extract_rows: DataFrame) -> DataFrame:
    """One row per (user, session, item) with artist, song and the user's name."""
    rows = extract_rows.select(
        casts.text_to_long("userId").alias("user_id"),
        casts.text_to_long("sessionId").alias("session_id"),
        casts.text_to_long("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_name"),
        F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"),
        *filters.LOG_ORDER,
    )
    picked = keys.last_per_key(
        rows, ["user_id", "session_id", "item_in_session"], filters.LOG_ORDER,
        ["artist_name", "song_name", "user_first_name", "user_last_name"],
    )
    return picked.select(*schemas.SONG_BY_USER_SESSION.fieldNames())


def user_by_listen(extract_rows: DataFrame) -> DataFrame:
    """One row per (title, user): repeat listens and equal titles of different artists merge."""
    rows = extract_rows.select(
        F.col("song").alias("song_name"),
        casts.text_to_long("userId").alias("user_id"),
        F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"),
        *filters.LOG_ORDER,
    )
    picked = keys.last_per_key(
        rows, ["song_name", "user_id"], filters.LOG_ORDER, ["user_first_name", "user_last_name"]
    )
    return picked.select(*schemas.USER_BY_LISTEN.fieldNames())


@dataclass(frozen=True)
class KeyedTable:
    """A table made for one question, with the key that the question names."""

    name: str
    schema: object
    layout: KeyLayout


KEYED_TABLES = (
    KeyedTable("song_by_session", schemas.SONG_BY_SESSION, KeyLayout(("session_id",), (("item_in_session", "ascending"),))),
    KeyedTable(
        "song_by_user_session", schemas.SONG_BY_USER_SESSION, KeyLayout(("user_id", "session_id"), (("item_in_session", "descending"),))
    ),
    KeyedTable("user_by_listen", schemas.USER_BY_LISTEN, KeyLayout(("song_name",), (("user_id", "ascending"),))),
)
BY_NAME = {t.name: t for t in KEYED_TABLES}
BUILDERS = {
    "song_by_session": song_by_session,
    "song_by_user_session": song_by_user_session,
    "user_by_listen": user_by_listen,
}


def store_keyed(df: DataFrame, path: str, name: str, mode: str = "errorifexists") -> None:
    layout = BY_NAME[name].layout
    files.write_keyed(df, path, layout.partition_key, layout.clustering_order(), mode)


def read_keyed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return files.read_parquet(spark, path, BY_NAME[name].schema)


def session_item(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """Question one: artist, song and length at one session item (at most one row)."""
    return table.filter(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item))
    ).select("artist_name", "song_name", "song_length")


def user_session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Question two: a user's session, last item first; the item number is not returned."""
    return (
        table.filter((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
        .orderBy(F.col("item_in_session").desc())
        .select("artist_name", "song_name", "user_first_name", "user_last_name")
    )


def song_listeners(table: DataFrame, song_name: str) -> DataFrame:
    """Question three: every listener of a title by user id; namesakes give separate rows."""
    return (
        table.filter(F.col("song_name") == F.lit(song_name))
        .orderBy(F.col("user_id").asc())
        .select("user_first_name", "user_last_name")
    )


def build(spark: SparkSession, csv_rows: DataFrame, root: str, mode: str = "errorifexists") -> DataFrame:
    """Write the quoted extract and the three keyed tables under ``root``.

    The extract is checkpointed once to the shared folder, so the four outputs
    read it instead of scanning the exports four times.  Returns
    (table_name, row_count) read back from storage.
    """
    ensure_checkpoint_dir(spark)
    rows = extract(csv_rows).checkpoint(eager=True)
    files.write_csv_quoted(rows.select(*schemas.EXTRACT_COLUMNS), f"{root}/extract", mode)
    for t in KEYED_TABLES:
        store_keyed(BUILDERS[t.name](rows), f"{root}/{t.name}", t.name, mode)
    counted = files.read_csv_text(spark, f"{root}/extract", schemas.EXTRACT).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.lit("extract").alias("table_name"), "row_count")
    for t in KEYED_TABLES:
        n = read_keyed(spark, f"{root}/{t.name}", t.name).agg(F.count(F.lit(1)).alias("row_count"))
        counted = counted.unionByName(n.select(F.lit(t.name).alias("table_name"), "row_count"))
    return counted


def merge_session_items(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rows keyed by (session, item): incoming rows replace stored ones.

    ``incoming`` has one row per key (as ``song_by_session`` gives); stored
    copies of a key collapse to one row.
    """
    key = ["session_id", "item_in_session"]
    return keys.replace_keys(stored.dropDuplicates(key), incoming, key)


def reset_tables(spark: SparkSession, db: str, buckets: int = keyed.BUCKETS) -> DataFrame:
    """Create the namespace if missing, drop and create the three keyed tables empty.

    Returns one row per column, as the catalog then describes it: table_name,
    position, column_name, data_type and key_role ('partition', 'clustering
    ascending', 'clustering descending' or null).
    """
    tables_sink.create_namespace(spark, db)
    for t in KEYED_TABLES:
        tables_sink.drop_table(spark, db, t.name)
        keyed.create_table(spark, db, t.name, t.schema, t.layout, buckets)
    names = [t.name for t in KEYED_TABLES]
    layouts = {name: keyed.layout_of(spark, db, name) for name in names}
    roles = [(name, c, layouts[name].role(c)) for name in names for c in tables_sink.read(spark, db, name).columns]
    role_df = spark.createDataFrame(roles, "table_name string, column_name string, key_role string")
    described = tables_sink.describe_tables(spark, db, names)
    return described.join(role_df, ["table_name", "column_name"], "left").select(
        "table_name", "position", "column_name", "data_type", "key_role"
    )


def load_tables(spark: SparkSession, db: str, csv_rows: DataFrame, buckets: int = keyed.BUCKETS) -> DataFrame:
    """Reset the three keyed tables of a namespace and fill them from the exports.

    Returns (table_name, row_count) read back from the tables.
    """
    ensure_checkpoint_dir(spark)
    rows = extract(csv_rows).checkpoint(eager=True)
    reset_tables(spark, db, buckets)
    for t in KEYED_TABLES:
        keyed.append(BUILDERS[t.name](rows), db, t.name)
    return tables_sink.table_counts(spark, db, [t.name for t in KEYED_TABLES])
