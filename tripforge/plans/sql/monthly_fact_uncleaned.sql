-- Nine measures per pickup month over raw 2024 trips that carry fare, total and distance.
WITH r AS (
  SELECT * FROM trip_records
  WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
    AND ends_with(source_file, '.parquet')
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND tpep_pickup_datetime IS NOT NULL
),
v AS (
  SELECT tpep_pickup_datetime AS ts, VendorID,
    CAST(total_amount AS DECIMAL(18,2)) AS rev, CAST(fare_amount AS DECIMAL(18,2)) AS fare,
    CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(18,2)) AS tip,
    CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(18,2)) AS toll,
    CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(18,2)) AS cong,
    CAST(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS DECIMAL(18,2)) AS apt,
    CAST(trip_distance AS DECIMAL(18,2)) AS dist
  FROM r
)
SELECT CAST(year(ts) AS BIGINT) AS year, CAST(month(ts) AS BIGINT) AS month,
  count(VendorID) AS total_trips,
  coalesce(CAST(sum(rev) AS DOUBLE), 0) AS total_revenue,
  coalesce(CAST(sum(fare) AS DOUBLE), 0) AS total_fare,
  coalesce(CAST(sum(tip) AS DOUBLE), 0) AS total_tips,
  coalesce(CAST(sum(toll) AS DOUBLE), 0) AS total_tolls,
  coalesce(CAST(sum(cong) AS DOUBLE), 0) AS total_congestion_surcharge,
  coalesce(CAST(sum(apt) AS DOUBLE), 0) AS total_airport_fee,
  CAST(sum(dist) AS DOUBLE) / count(dist) AS avg_trip_distance,
  CAST(sum(fare) AS DOUBLE) / count(fare) AS avg_fare_per_trip
FROM v GROUP BY 1, 2
