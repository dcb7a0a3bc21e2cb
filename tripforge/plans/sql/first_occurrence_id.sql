-- Position of every silver row in (silver_file, source_row) order.
WITH silver AS ({silver_rows})
SELECT silver_file, source_row,
  CAST(row_number() OVER (ORDER BY silver_file, source_row) AS BIGINT) AS pos
FROM silver
