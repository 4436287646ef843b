-- Lines that are not blank and do not hold exactly one JSON object.
SELECT src_file, line_no, value FROM raw_log_lines
WHERE NOT regexp_matches(value, '^\s*$')
  AND NOT (json_valid(value) AND regexp_replace(value, '^\s+|\s+$', '', 'g') LIKE '{%}')
