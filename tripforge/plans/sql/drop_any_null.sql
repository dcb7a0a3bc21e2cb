-- Trip records with no trip column NULL or NaN.
SELECT * FROM trip_records
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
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
