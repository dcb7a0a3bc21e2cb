-- Bronze keys of 2024's month files (case-sensitive tests), with their length.
SELECT path, size_bytes AS length
FROM (
  SELECT *, row_number() OVER (PARTITION BY path
                               ORDER BY last_modified DESC, etag DESC, size_bytes DESC) AS rn
  FROM object_listing WHERE store = 'bronze'
) newest
WHERE rn = 1 AND starts_with(path, 'bronze/year=2024/') AND contains(path, 'month=')
  AND ends_with(path, '.parquet')
