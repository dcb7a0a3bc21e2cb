-- Pickup months per bronze file of both layouts, against the file's folder.
WITH t AS (
  SELECT source_file, tpep_pickup_datetime FROM trip_records
  UNION ALL SELECT source_file, tpep_pickup_datetime FROM legacy_trips
), g AS (
  SELECT source_file, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month, count(*) AS trips
  FROM t GROUP BY 1, 2, 3
), f AS (
  SELECT *, CAST(nullif(regexp_extract(source_file, '(?:^|/)year=([0-9]+)/', 1), '') AS BIGINT) AS file_year,
    CAST(nullif(regexp_extract(source_file, '(?:^|/)month=([0-9]+)/', 1), '') AS BIGINT) AS file_month
  FROM g
)
SELECT source_file, pickup_year, pickup_month, file_year, file_month, trips,
  coalesce(pickup_year = file_year AND pickup_month = file_month, false) AS in_folder_month
FROM f
