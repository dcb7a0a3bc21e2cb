-- One calendar row per pickup date of the last silver file.
WITH silver AS (
  SELECT * FROM ({silver_rows}) s
  WHERE silver_file = (
    SELECT max(replace(source_file, 'bronze/', 'silver/')) FROM trip_records
    WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
      AND ends_with(source_file, '.parquet'))
)
SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS date,
  CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS day_of_week,
  CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
  CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
  CASE WHEN month(tpep_pickup_datetime) = 12 THEN 'Holiday' ELSE 'Regular' END AS holiday_flag
FROM silver
