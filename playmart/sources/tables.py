"""Readers for the stored tables a load receives, each with its declared schema.

Every table lives as ``<root>/<name>.parquet``.  Passing the schema to the
reader means no inference pass, only the declared columns are read, and a
type change upstream fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmart import schemas


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records with the path of the file each came from."""
    return read_table(spark, root, "song_catalog", schemas.CATALOG)


def play_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed JSON log events with their file and line number."""
    return read_table(spark, root, "play_log", schemas.LOG)


def play_log_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily CSV exports, every field as text."""
    return read_table(spark, root, "play_log_csv", schemas.CSV_LOG)


def raw_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unparsed JSON log lines with file and line number."""
    return read_table(spark, root, "raw_log_lines", schemas.RAW_LINES)


def stored_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_users", schemas.STORED_USERS)


def stored_songplays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_songplays", schemas.STORED_SONGPLAYS)


def stored_session_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_session_items", schemas.STORED_SESSION_ITEMS)
