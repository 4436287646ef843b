"""Row filters and projections shared by the profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Page value that marks a song play in the event log.
PLAY_PAGE = "NextSong"

# Arrival order of the parsed log and of the CSV exports: file, then line.
LOG_ORDER = ("src_file", "src_line")
# Arrival order of the catalog: one record per file path.
CATALOG_ORDER = ("src_path",)


def plays(events: DataFrame, pages: Sequence[str] = (PLAY_PAGE,)) -> DataFrame:
    """Events whose page is exactly one of ``pages`` (song plays by default)."""
    if len(pages) == 1:
        return events.filter(F.col("page") == pages[0])
    return events.filter(F.col("page").isin(*pages))


def has_artist(events: DataFrame) -> DataFrame:
    """Rows that name an artist; the page is not looked at."""
    return events.filter(F.col("artist") != "")


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose ``cols`` are all non-null; empty text is kept."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond) if cond is not None else df


def known_user(events: DataFrame) -> DataFrame:
    """Events of a logged-in user (a non-empty user id)."""
    return events.filter(F.col("userId") != "")
