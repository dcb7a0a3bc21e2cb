-- Nine measures per pickup year and month; sums of values taken to two decimals.
WITH silver AS ({silver_rows}),
v AS (
  SELECT tpep_pickup_datetime AS ts, VendorID,
    CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(18,2)) AS rev,
    CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(18,2)) AS fare,
    CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(18,2)) AS tip,
    CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(18,2)) AS toll,
    CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(18,2)) AS cong,
    CAST(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS DECIMAL(18,2)) AS apt,
    CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(18,2)) AS dist
  FROM silver WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT CAST(year(ts) AS BIGINT) AS year, CAST(month(ts) AS BIGINT) AS month,
  count(VendorID) AS total_trips,
  coalesce(CAST(sum(rev) AS DOUBLE), 0) AS total_revenue,
  coalesce(CAST(sum(fare) AS DOUBLE), 0) AS total_fare,
  coalesce(CAST(sum(tip) AS DOUBLE), 0) AS total_tips,
  coalesce(CAST(sum(toll) AS DOUBLE), 0) AS total_tolls,
  coalesce(CAST(sum(cong) AS DOUBLE), 0) AS total_congestion_surcharge,
  coalesce(CAST(sum(apt) AS DOUBLE), 0) AS total_airport_fee,
  CASE WHEN count(dist) > 0 THEN coalesce(CAST(sum(dist) AS DOUBLE), 0) / count(dist) END AS avg_trip_distance,
  CASE WHEN count(fare) > 0 THEN coalesce(CAST(sum(fare) AS DOUBLE), 0) / count(fare) END AS avg_fare_per_trip
FROM v GROUP BY 1, 2
