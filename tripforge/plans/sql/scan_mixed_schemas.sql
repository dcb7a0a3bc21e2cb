-- Month files of 2023 and 2024 from both layouts in the current schema.
SELECT * FROM trip_records
WHERE (starts_with(source_file, 'bronze/year=2023/') OR starts_with(source_file, 'bronze/year=2024/'))
  AND contains(source_file, 'month=') AND ends_with(source_file, '.parquet')
UNION ALL
SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS BIGINT), trip_distance, CAST(RatecodeID AS BIGINT), store_and_fwd_flag,
  CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  airport_fee AS Airport_fee, source_file, source_row
FROM legacy_trips
WHERE (starts_with(source_file, 'bronze/year=2023/') OR starts_with(source_file, 'bronze/year=2024/'))
  AND contains(source_file, 'month=') AND ends_with(source_file, '.parquet')
