-- Totals per pickup date and route id; sums of values taken to two decimals.
WITH silver AS ({silver_rows}),
numbered AS (SELECT *, row_number() OVER (ORDER BY silver_file, source_row) AS pos FROM silver),
identified AS (SELECT *, min(pos) OVER (PARTITION BY PULocationID, DOLocationID) AS location_id FROM numbered)
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(location_id AS BIGINT) AS location_id, count(*) AS total_trips,
  CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare,
  CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_tips,
  CAST(sum(CAST(tolls_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_tolls,
  CAST(sum(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE) AS total_congestion_surcharge,
  CAST(sum(CAST(Airport_fee AS DECIMAL(18,2))) AS DOUBLE) AS total_airport_fee,
  CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS total_distance
FROM identified GROUP BY 1, 2
