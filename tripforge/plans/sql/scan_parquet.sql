-- Records of the 2024 month files, unchanged.
SELECT * FROM trip_records
WHERE starts_with(source_file, 'bronze/year=2024/') AND contains(source_file, 'month=')
  AND ends_with(source_file, '.parquet')
