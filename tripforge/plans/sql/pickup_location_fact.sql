-- Five measures per pickup zone; sums of values taken to two decimals.
WITH silver AS ({silver_rows}),
v AS (
  SELECT PULocationID, VendorID,
    CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(18,2)) AS rev,
    CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(18,2)) AS fare,
    CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(18,2)) AS dist
  FROM silver WHERE PULocationID IS NOT NULL
)
SELECT PULocationID, count(VendorID) AS total_trips,
  coalesce(CAST(sum(rev) AS DOUBLE), 0) AS total_revenue,
  coalesce(CAST(sum(fare) AS DOUBLE), 0) AS total_fare,
  CASE WHEN count(dist) > 0 THEN coalesce(CAST(sum(dist) AS DOUBLE), 0) / count(dist) END AS avg_trip_distance,
  CASE WHEN count(fare) > 0 THEN coalesce(CAST(sum(fare) AS DOUBLE), 0) / count(fare) END AS avg_fare_per_trip
FROM v GROUP BY 1
