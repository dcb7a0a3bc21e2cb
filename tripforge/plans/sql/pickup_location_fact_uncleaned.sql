-- Five measures per pickup zone over raw 2024 trips that carry fare, total and distance.
WITH r AS (
  SELECT * FROM trip_records
  WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
    AND ends_with(source_file, '.parquet')
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND PULocationID IS NOT NULL
)
SELECT PULocationID, count(VendorID) AS total_trips,
  coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_revenue,
  coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_fare,
  CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
  CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_per_trip
FROM r GROUP BY 1
