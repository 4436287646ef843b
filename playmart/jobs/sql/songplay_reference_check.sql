-- Stored facts whose user, song or artist reference has no parent row.
SELECT songplay_id, 'user_id' AS ref_column, CAST(user_id AS VARCHAR) AS ref_value
FROM stored_songplays
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT songplay_id, 'song_id', song_id FROM stored_songplays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL)
UNION ALL
SELECT songplay_id, 'artist_id', artist_id FROM stored_songplays
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM song_catalog WHERE artist_id IS NOT NULL)
