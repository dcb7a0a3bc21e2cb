-- The star table of each export file, by the first name token in its lower-cased path.
SELECT path,
  CASE WHEN contains(lower(path), 'total_aggregated') THEN 'TotalAggregatedFact'
       WHEN contains(lower(path), 'location_aggregated') THEN 'LocationAggregatedFact'
       WHEN contains(lower(path), 'location_dimension') THEN 'LocationDimension'
       WHEN contains(lower(path), 'time_dimension') THEN 'TimeDimension' END AS "table"
FROM (SELECT DISTINCT path FROM gold_csv_lines) p
WHERE ends_with(lower(path), '.csv') AND NOT starts_with(path, '_temporary/')
  AND NOT contains(path, '/_temporary/')
