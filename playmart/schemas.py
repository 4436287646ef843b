"""Declared schemas of the inputs and of every output table.

Inputs are read with these schemas instead of inferring them, so a load never
needs an extra pass over the data and a type change upstream fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, F = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.FloatType()
NTZ = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One catalog record: one JSON object per song file.
CATALOG_FIELDS = (
    ("num_songs", L),
    ("artist_id", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("artist_location", S),
    ("artist_name", S),
    ("song_id", S),
    ("title", S),
    ("duration", D),
    ("year", L),
)
CATALOG_RECORD = struct(*CATALOG_FIELDS)
CATALOG_COLUMNS = [n for n, _ in CATALOG_FIELDS]
# The catalog as stored: the path of the file each record came from, then the record.
CATALOG = struct(("src_path", S), *CATALOG_FIELDS)

# One event of the JSON log, in the key order of a log line.
EVENT_FIELDS = (
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", L),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", D),
    ("sessionId", L),
    ("song", S),
    ("status", L),
    ("ts", L),
    ("userAgent", S),
    ("userId", S),
)
EVENT = struct(*EVENT_FIELDS)
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
# The parsed log: file and line number, then the event.
LOG = struct(("src_file", S), ("src_line", L), *EVENT_FIELDS)

# The CSV exports carry the event fields without the user agent, all as text.
CSV_EVENT_COLUMNS = [n for n in EVENT_COLUMNS if n != "userAgent"]
CSV_EVENT = struct(*[(n, S) for n in CSV_EVENT_COLUMNS])
CSV_LOG = struct(("src_file", S), ("src_line", L), *[(n, S) for n in CSV_EVENT_COLUMNS])

# Unparsed log lines.
RAW_LINES = struct(("src_file", S), ("line_no", L), ("value", S))

# The flat extract of the CSV exports.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]
EXTRACT = struct(*[(n, S) for n in EXTRACT_COLUMNS])

# Relational star tables.
REL_USERS = struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
REL_SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
REL_ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", I), ("longitude", I))
REL_TIME = struct(
    ("start_time", L), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", S)
)
REL_SONGPLAY = struct(
    ("songplay_id", L), ("start_time", L), ("user_id", L), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", S), ("location", S), ("user_agent", S),
)

# Warehouse staging and star tables.
DEC2 = T.DecimalType(2, 0)
DEC4 = T.DecimalType(4, 0)
STAGING_EVENTS = struct(("id", L), *EVENT_FIELDS[:15], ("ts", NTZ), ("userAgent", S), ("userId", S))
STAGING_SONGS = struct(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S), ("duration", D),
    ("year", DEC4),
)
WH_SONGPLAY = struct(
    ("songplay_id", L), ("start_time", NTZ), ("user_id", S), ("level", S), ("song_id", S),
    ("artist_id", S), ("location", S), ("user_agent", S),
)
WH_USERS = struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
WH_SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", DEC4), ("duration", D))
WH_ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
WH_TIME = struct(
    ("start_time", NTZ), ("hour", DEC2), ("day", DEC2), ("week", DEC2), ("month", DEC2),
    ("year", DEC4), ("weekday", S),
)

# Lake datasets.
LAKE_SONGS = struct(("song_id", S), ("title", S), ("duration", D), ("artist_id", S), ("year", L))
LAKE_ARTISTS = struct(
    ("artist_id", S), ("artist_name", S), ("artist_location", S), ("artist_latitude", D),
    ("artist_longitude", D),
)
LAKE_USERS = struct(("userId", S), ("firstName", S), ("lastName", S), ("gender", S), ("level", S))
LAKE_TIME = struct(
    ("start_time", S), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", S)
)
LAKE_SONGPLAYS = struct(
    ("songplay_id", L), ("start_time", S), ("user_id", S), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S), ("month", I),
    ("year", I),
)

# Serving tables, keyed by a partition key and ordered by clustering columns.
SONG_BY_SESSION = struct(
    ("session_id", L), ("item_in_session", L), ("artist_name", S), ("song_name", S), ("song_length", F)
)
SONG_BY_USER_SESSION = struct(
    ("user_id", L), ("session_id", L), ("item_in_session", L), ("artist_name", S), ("song_name", S),
    ("user_first_name", S), ("user_last_name", S),
)
USER_BY_LISTEN = struct(("song_name", S), ("user_id", L), ("user_first_name", S), ("user_last_name", S))

# Tables left by an earlier load.
STORED_USERS = REL_USERS
STORED_SONGPLAYS = REL_SONGPLAY
STORED_SESSION_ITEMS = SONG_BY_SESSION

# Result shapes shared by several jobs.
TABLE_COUNTS = struct(("table_name", S), ("row_count", L))
TABLE_COLUMNS = struct(("table_name", S), ("position", I), ("column_name", S), ("data_type", S))
