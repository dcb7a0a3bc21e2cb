-- Trip records that carry a fare, a total and a distance.
SELECT * FROM trip_records
WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
