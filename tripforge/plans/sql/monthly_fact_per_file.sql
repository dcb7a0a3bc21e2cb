-- Nine measures per silver file and pickup month.
WITH silver AS ({silver_rows})
SELECT silver_file, CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
  CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
  count(VendorID) AS total_trips,
  coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_revenue,
  coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_fare,
  coalesce(CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_tips,
  coalesce(CAST(sum(CAST(tolls_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_tolls,
  coalesce(CAST(sum(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_congestion_surcharge,
  coalesce(CAST(sum(CAST(Airport_fee AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_airport_fee,
  CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
  CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_per_trip
FROM silver GROUP BY 1, 2, 3
