-- Plain means of present values per payment type of raw trips.
SELECT payment_type,
  avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS avg_trip_distance,
  avg(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END) AS avg_fare,
  avg(CASE WHEN NOT isnan(congestion_surcharge) THEN congestion_surcharge END) AS avg_congestion
FROM trip_records GROUP BY 1
