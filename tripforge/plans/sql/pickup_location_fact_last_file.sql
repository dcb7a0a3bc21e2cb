-- Five measures per pickup zone over the last silver file only.
WITH silver AS (
  SELECT * FROM ({silver_rows}) s
  WHERE silver_file = (
    SELECT max(replace(source_file, 'bronze/', 'silver/')) FROM trip_records
    WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
      AND ends_with(source_file, '.parquet'))
)
SELECT PULocationID, count(VendorID) AS total_trips,
  coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_revenue,
  coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_fare,
  CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
  CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_per_trip
FROM silver GROUP BY 1
