-- Distinct events over the 18 event columns.
SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM play_log
