-- Overall trips, revenue and fare of the two facts over the silver rows, compared.
WITH silver AS ({silver_rows}),
by_month AS (
  SELECT count(VendorID) AS total_trips,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
    CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare
  FROM silver WHERE tpep_pickup_datetime IS NOT NULL
), by_zone AS (
  SELECT count(VendorID) AS total_trips,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
    CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare
  FROM silver WHERE PULocationID IS NOT NULL
), pairs AS (
  SELECT 'total_trips' AS measure, CAST(m.total_trips AS DOUBLE) AS by_month,
    CAST(z.total_trips AS DOUBLE) AS by_zone FROM by_month m, by_zone z
  UNION ALL SELECT 'total_revenue', m.total_revenue, z.total_revenue FROM by_month m, by_zone z
  UNION ALL SELECT 'total_fare', m.total_fare, z.total_fare FROM by_month m, by_zone z
)
SELECT measure, by_month, by_zone, by_month - by_zone AS difference,
  abs(by_month - by_zone) <= 1e-9 * greatest(abs(by_month), abs(by_zone), 1.0) AS agree
FROM pairs
