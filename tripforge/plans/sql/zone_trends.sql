-- Trips and revenue of every pickup zone in every month that has files, compared with the month before.
WITH files AS (
  SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM legacy_trips
), processed AS (
  SELECT * FROM files
  WHERE regexp_matches(source_file, '^bronze/year=(2023|2024)/.*month=.*[.]parquet$')
), months AS (
  SELECT DISTINCT CAST(regexp_extract(source_file, '/year=([0-9]+)/', 1) AS BIGINT) AS year,
    CAST(regexp_extract(source_file, '/month=([0-9]+)/', 1) AS BIGINT) AS month
  FROM processed
), counted AS (
  SELECT year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month, PULocationID,
    count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM processed
  -- A sum is null or NaN as soon as one of its parts is.
  WHERE NOT isnan(CAST(VendorID + passenger_count + RatecodeID + PULocationID + DOLocationID + payment_type
      + trip_distance + fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
      + total_amount + congestion_surcharge + Airport_fee AS DOUBLE))
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND store_and_fwd_flag IS NOT NULL
  GROUP BY ALL
), grid AS (
  SELECT m.year, m.month, z.PULocationID, coalesce(c.trips, 0) AS trips, coalesce(c.revenue, 0) AS revenue
  FROM months m
  CROSS JOIN (SELECT DISTINCT PULocationID FROM counted SEMI JOIN months USING (year, month)) z
  LEFT JOIN counted c ON c.year = m.year AND c.month = m.month AND c.PULocationID = z.PULocationID
)
SELECT g.year, g.month, g.PULocationID, g.trips, g.revenue,
  g.trips / nullif(sum(g.trips) OVER (PARTITION BY g.year, g.month), 0) AS share,
  g.trips - p.trips AS trips_change,
  (g.trips - p.trips) / nullif(p.trips, 0) AS growth,
  rank() OVER (PARTITION BY g.year, g.month ORDER BY g.trips DESC) AS rank
FROM grid g
LEFT JOIN grid p ON p.PULocationID = g.PULocationID AND p.year * 12 + p.month = g.year * 12 + g.month - 1
