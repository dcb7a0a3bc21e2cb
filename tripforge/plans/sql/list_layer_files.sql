-- Objects of the bronze store, each key resolved to its newest listing entry.
SELECT path, size_bytes AS length, last_modified AS modificationTime, etag
FROM (
  SELECT *, row_number() OVER (PARTITION BY path
                               ORDER BY last_modified DESC, etag DESC, size_bytes DESC) AS rn
  FROM object_listing WHERE store = 'bronze'
) newest
WHERE rn = 1
