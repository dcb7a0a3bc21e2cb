-- Calendar attributes of every silver trip.
WITH silver AS ({silver_rows})
SELECT silver_file, source_row, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
  CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
  CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS day_of_week,
  CASE WHEN month(tpep_pickup_datetime) = 12 THEN 'Holiday' ELSE 'Regular' END AS holiday_flag
FROM silver
