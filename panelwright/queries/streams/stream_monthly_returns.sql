SELECT asset_id, date_trunc('month', date)::DATE AS month, min(date) AS first_date, max(date) AS last_date,
       count(*)::INT AS trading_days,
       last(adjusted_close ORDER BY date) / first(adjusted_close ORDER BY date) - 1 AS return_local,
       avg(volume) AS mean_volume
FROM (SELECT * FROM raw_price_staging QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival) = 1)
WHERE close > 0 AND adjusted_close > 0 AND isfinite(close) AND isfinite(adjusted_close)
  AND asset_id IN (SELECT asset_id FROM dim_asset)
GROUP BY ALL
