-- Number of rows that name an artist.
SELECT count(*) AS row_count FROM play_log_csv WHERE artist <> ''
