-- Objects, bytes and zero-byte objects per store, each key resolved to its newest entry.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store, path
                                 ORDER BY last_modified DESC, etag DESC, size_bytes DESC) AS rn
    FROM object_listing) x
  WHERE rn = 1
)
SELECT store, count(*) AS objects, sum(size_bytes)::BIGINT AS bytes,
  sum(CASE WHEN size_bytes = 0 THEN 1 ELSE 0 END)::BIGINT AS empty_objects
FROM newest GROUP BY store
