-- One calendar row per pickup date of the silver trips (Monday = 0).
WITH silver AS ({silver_rows})
SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS date,
  CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS day_of_week,
  CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
  CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
  CASE WHEN month(tpep_pickup_datetime) = 12 THEN 'Holiday' ELSE 'Regular' END AS holiday_flag
FROM silver
