-- Months 1 to 8 of 2024 whose bronze key is not listed in the bronze store.
WITH manifest AS (
  SELECT CAST(2024 AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
    printf('https://trip-data.example.net/yellow/yellow_tripdata_%d-%02d.parquet', 2024, m) AS url,
    printf('bronze/year=%d/month=%02d/yellow_tripdata_%d-%02d.parquet', 2024, m, 2024, m) AS key
  FROM range(1, 9) r(m)
)
SELECT * FROM manifest
WHERE key NOT IN (SELECT path FROM object_listing WHERE store = 'bronze')
