-- Song ids that occur in more than one catalog row, and the null id if present.
SELECT song_id, count(*) AS occurrences
FROM song_catalog
GROUP BY song_id
HAVING count(*) > 1 OR song_id IS NULL
