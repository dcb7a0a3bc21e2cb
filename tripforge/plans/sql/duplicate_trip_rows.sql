-- Groups of records equal in all nineteen trip columns, with at least two members.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  Airport_fee, count(*) AS copies, count(DISTINCT source_file) AS files,
  min({{'f': source_file, 'r': source_row}}).f AS first_file,
  min({{'f': source_file, 'r': source_row}}).r AS first_row
FROM trip_records
GROUP BY ALL HAVING count(*) >= 2
