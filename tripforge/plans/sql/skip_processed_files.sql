-- 2024 bronze month files with no silver object at the mirrored key, or an older one.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store, path
                                 ORDER BY last_modified DESC, etag DESC, size_bytes DESC) AS rn
    FROM object_listing) x
  WHERE rn = 1
), b AS (
  SELECT path, size_bytes AS length, last_modified, replace(path, 'bronze/', 'silver/') AS silver_path
  FROM newest WHERE store = 'bronze' AND starts_with(path, 'bronze/year=2024/')
    AND contains(path, 'month=') AND ends_with(path, '.parquet')
), s AS (
  SELECT path, last_modified FROM newest WHERE store = 'silver'
    AND starts_with(path, 'silver/year=2024/') AND contains(path, 'month=')
    AND ends_with(path, '.parquet')
)
SELECT b.path, b.length, b.silver_path
FROM b LEFT JOIN s ON s.path = b.silver_path
WHERE s.path IS NULL OR s.last_modified < b.last_modified
