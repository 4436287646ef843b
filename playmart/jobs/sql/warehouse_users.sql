-- Distinct user tuples over all good log lines with a user id.
WITH good AS (
  SELECT value FROM raw_log_lines
  WHERE value IS NOT NULL AND json_valid(value)
    AND regexp_replace(value, '^\s+|\s+$', '', 'g') LIKE '{%}'
)
SELECT DISTINCT json_extract_string(value, '$.userId') AS user_id,
       json_extract_string(value, '$.firstName') AS first_name,
       json_extract_string(value, '$.lastName') AS last_name,
       json_extract_string(value, '$.gender') AS gender,
       json_extract_string(value, '$.level') AS level
FROM good WHERE json_extract_string(value, '$.userId') IS NOT NULL
