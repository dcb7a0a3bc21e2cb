-- Every gold-store object classified; first matching rule wins.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY last_modified DESC, etag DESC, size_bytes DESC) AS rn
    FROM object_listing WHERE store = 'gold') x
  WHERE rn = 1
)
SELECT path,
  CASE WHEN starts_with(path, '_temporary/') OR contains(path, '/_temporary/') THEN 'temporary'
       WHEN starts_with(path, 'gold/sparkHistoryLogs/') THEN 'log'
       WHEN ends_with(lower(path), '.csv') AND (contains(lower(path), 'total_aggregated')
            OR contains(lower(path), 'location_aggregated')
            OR contains(lower(path), 'location_dimension')
            OR contains(lower(path), 'time_dimension')) THEN 'export'
       WHEN ends_with(lower(path), '.csv') THEN 'unknown_csv'
       ELSE 'other' END AS kind,
  nullif(regexp_extract(path, '^gold/batch=([^/]+)/', 1), '') AS batch,
  size_bytes AS length
FROM newest
