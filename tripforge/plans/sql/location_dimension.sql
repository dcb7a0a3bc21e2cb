-- One row per route; id = position of its first silver row in file order.
WITH silver AS ({silver_rows}),
numbered AS (SELECT *, row_number() OVER (ORDER BY silver_file, source_row) AS pos FROM silver)
SELECT CAST(min(pos) AS BIGINT) AS location_id, PULocationID, DOLocationID
FROM numbered GROUP BY 2, 3
