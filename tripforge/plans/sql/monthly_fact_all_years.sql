-- Nine measures per pickup month over complete records of the 2023 and 2024 month files,
-- read from both file layouts.
WITH rows AS (
  SELECT VendorID, tpep_pickup_datetime, trip_distance, fare_amount, tip_amount, tolls_amount,
    congestion_surcharge, Airport_fee, total_amount
  FROM trip_records
  WHERE (starts_with(source_file, 'bronze/year=2023/') OR starts_with(source_file, 'bronze/year=2024/'))
    AND contains(source_file, 'month=') AND ends_with(source_file, '.parquet')
    AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND RatecodeID IS NOT NULL AND store_and_fwd_flag IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND extra IS NOT NULL AND NOT isnan(extra) AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
    AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
    AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
    AND Airport_fee IS NOT NULL AND NOT isnan(Airport_fee)
  UNION ALL
  SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, trip_distance, fare_amount, tip_amount,
    tolls_amount, congestion_surcharge, airport_fee, total_amount
  FROM legacy_trips
  WHERE (starts_with(source_file, 'bronze/year=2023/') OR starts_with(source_file, 'bronze/year=2024/'))
    AND contains(source_file, 'month=') AND ends_with(source_file, '.parquet')
    AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND RatecodeID IS NOT NULL AND NOT isnan(RatecodeID) AND store_and_fwd_flag IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND extra IS NOT NULL AND NOT isnan(extra) AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
    AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
    AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
    AND airport_fee IS NOT NULL AND NOT isnan(airport_fee)
)
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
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
FROM rows GROUP BY 1, 2
