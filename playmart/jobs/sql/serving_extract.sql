-- Rows that name an artist, eleven text columns.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM play_log_csv WHERE artist <> ''
