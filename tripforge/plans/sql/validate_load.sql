-- Per export batch: files, files routed to no table, files without a data line.
WITH files AS (
  SELECT path,
    regexp_extract(path, '^gold/batch=([^/]+)/', 1) AS batch,
    count(*) FILTER (WHERE regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') <> '')
      AS text_lines,
    NOT (contains(lower(path), 'total_aggregated') OR contains(lower(path), 'location_aggregated')
         OR contains(lower(path), 'location_dimension') OR contains(lower(path), 'time_dimension'))
      AS unknown
  FROM gold_csv_lines
  WHERE ends_with(lower(path), '.csv') AND NOT starts_with(path, '_temporary/')
    AND NOT contains(path, '/_temporary/')
  GROUP BY path
)
SELECT batch, count(*) AS files,
  sum(CASE WHEN unknown THEN 1 ELSE 0 END)::BIGINT AS unknown,
  sum(CASE WHEN text_lines <= 1 THEN 1 ELSE 0 END)::BIGINT AS empty,
  count(*) > 0 AND sum(CASE WHEN unknown THEN 1 ELSE 0 END) = 0
    AND sum(CASE WHEN text_lines <= 1 THEN 1 ELSE 0 END) = 0 AS ok
FROM files WHERE batch <> ''
GROUP BY batch
