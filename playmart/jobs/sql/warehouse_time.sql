-- One row per distinct event instant of any good log line; weekday Sunday '0'.
WITH good AS (
  SELECT value FROM raw_log_lines
  WHERE value IS NOT NULL AND json_valid(value)
    AND regexp_replace(value, '^\s+|\s+$', '', 'g') LIKE '{%}'
), instants AS (
  SELECT DISTINCT make_timestamp(TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) * 1000) AS t
  FROM good WHERE TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) IS NOT NULL
)
SELECT t AS start_time, CAST(hour(t) AS DECIMAL(2,0)) AS hour, CAST(day(t) AS DECIMAL(2,0)) AS day,
       CAST(weekofyear(t) AS DECIMAL(2,0)) AS week, CAST(month(t) AS DECIMAL(2,0)) AS month,
       CAST(year(t) AS DECIMAL(4,0)) AS year, CAST(dayofweek(t) AS VARCHAR) AS weekday
FROM instants
