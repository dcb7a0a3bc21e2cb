-- Rows, present vendor ids and present distances per pickup month of raw trips.
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
  CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
  count(*) AS rows, count(VendorID) AS vendor_count,
  count(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS distance_count
FROM trip_records GROUP BY 1, 2
