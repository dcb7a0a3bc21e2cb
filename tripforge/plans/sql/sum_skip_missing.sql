-- Surcharge and tip totals per payment type, values taken to two decimals.
SELECT payment_type,
  coalesce(CAST(sum(CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(18,2))) AS DOUBLE), 0) AS congestion_total,
  coalesce(CAST(sum(CAST(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS DECIMAL(18,2))) AS DOUBLE), 0) AS airport_fee_total,
  coalesce(CAST(sum(CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(18,2))) AS DOUBLE), 0) AS tip_total
FROM trip_records GROUP BY 1
