-- Nine measures per pickup month over the last silver file only.
WITH silver AS (
  SELECT * FROM ({silver_rows}) s
  WHERE silver_file = (
    SELECT max(replace(source_file, 'bronze/', 'silver/')) FROM trip_records
    WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
      AND ends_with(source_file, '.parquet'))
),
v AS (
  SELECT tpep_pickup_datetime AS ts, VendorID,
    CAST(total_amount AS DECIMAL(18,2)) AS rev, CAST(fare_amount AS DECIMAL(18,2)) AS fare,
    CAST(tip_amount AS DECIMAL(18,2)) AS tip, CAST(tolls_amount AS DECIMAL(18,2)) AS toll,
    CAST(congestion_surcharge AS DECIMAL(18,2)) AS cong, CAST(Airport_fee AS DECIMAL(18,2)) AS apt,
    CAST(trip_distance AS DECIMAL(18,2)) AS dist
  FROM silver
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
