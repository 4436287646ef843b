-- Distinct log files per folder.
SELECT regexp_extract(src_file, '^(.*)/[^/]*$', 1) AS folder, count(DISTINCT src_file) AS file_count
FROM play_log
GROUP BY 1
