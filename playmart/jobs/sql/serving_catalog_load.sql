-- Different keys of the three keyed tables among rows that name an artist.
WITH r AS (SELECT * FROM play_log_csv WHERE artist <> '')
SELECT 'song_by_session' AS table_name, count(DISTINCT (sessionId, itemInSession)) AS row_count FROM r
UNION ALL SELECT 'song_by_user_session', count(DISTINCT (userId, sessionId, itemInSession)) FROM r
UNION ALL SELECT 'user_by_listen', count(DISTINCT (song, userId)) FROM r
