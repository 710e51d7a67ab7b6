SELECT asset_id, date, open, high, low, close, adjusted_close, volume, downloaded_at, arrival IS NOT NULL AS is_new
FROM (SELECT * FROM raw_price_daily UNION ALL BY NAME SELECT * FROM raw_price_staging)
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival NULLS FIRST) = 1
