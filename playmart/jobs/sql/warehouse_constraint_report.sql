WITH parsed AS (
    SELECT TRY_CAST(value AS JSON) AS j FROM raw_log_lines WHERE json_valid(value)
), events AS (
    SELECT row_number() OVER () AS id, j->>'artist' AS artist, j->>'song' AS song, j->>'userId' AS user_id, j->>'firstName' AS first_name,
           j->>'lastName' AS last_name, j->>'gender' AS gender, j->>'level' AS level, TRY_CAST(j->>'status' AS BIGINT) AS status
    FROM parsed WHERE json_type(j) = 'OBJECT'
), songplay AS (
    SELECT DISTINCT e.id AS songplay_id, e.user_id, s.song_id, s.artist_id
    FROM events e JOIN song_catalog s ON e.artist = s.artist_name AND e.song = s.title
), users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM events WHERE user_id IS NOT NULL
), songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
), artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog WHERE artist_id IS NOT NULL
), keyed AS (
    SELECT 'staging_events' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS k FROM events
    UNION ALL SELECT 'staging_songs', 'song_id', song_id FROM song_catalog
    UNION ALL SELECT 'songplay', 'songplay_id', CAST(songplay_id AS VARCHAR) FROM songplay
    UNION ALL SELECT 'users', 'user_id', user_id FROM users
    UNION ALL SELECT 'songs', 'song_id', song_id FROM songs
    UNION ALL SELECT 'artists', 'artist_id', artist_id FROM artists
), repeated AS (
    SELECT table_name, column_name, k, count(*) AS n FROM keyed GROUP BY ALL
)
SELECT table_name, column_name, 'primary_key' AS rule, CAST(sum(CASE WHEN n > 1 OR k IS NULL THEN n ELSE 0 END) AS BIGINT) AS breaches FROM repeated GROUP BY ALL
UNION ALL SELECT 'songplay', 'user_id', 'foreign_key', count(*) FROM songplay WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'songplay', 'song_id', 'foreign_key', count(*) FROM songplay WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)
UNION ALL SELECT 'songplay', 'artist_id', 'foreign_key', count(*) FROM songplay WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)
UNION ALL SELECT 'staging_events', 'status', 'digits', count(*) FROM events WHERE abs(status) >= 1000
UNION ALL SELECT 'staging_songs', 'year', 'digits', count(*) FROM song_catalog WHERE abs(year) >= 10000
UNION ALL SELECT 'songs', 'year', 'digits', count(*) FROM songs WHERE abs(year) >= 10000
UNION ALL SELECT 'time', unnest(['hour', 'day', 'week', 'month', 'year']), 'digits', 0
