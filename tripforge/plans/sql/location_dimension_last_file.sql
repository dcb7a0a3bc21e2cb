-- Routes of the last silver file, id = position of the first row within that file.
WITH silver AS (
  SELECT * FROM ({silver_rows}) s
  WHERE silver_file = (
    SELECT max(replace(source_file, 'bronze/', 'silver/')) FROM trip_records
    WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
      AND ends_with(source_file, '.parquet'))
),
numbered AS (SELECT *, row_number() OVER (ORDER BY source_row) AS pos FROM silver)
SELECT CAST(min(pos) AS BIGINT) AS location_id, PULocationID, DOLocationID
FROM numbered GROUP BY 2, 3
