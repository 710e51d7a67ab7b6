-- uses: payload_bars
WITH owners AS (
    SELECT exchange_code, ticker, first(asset_id ORDER BY coalesce(is_active, false) DESC, asset_id) AS asset_id
    FROM dim_asset GROUP BY ALL
)
SELECT asset_id, date, exchange_code, open, high, low, close, adjusted_close, volume
FROM payload_bars b JOIN owners o USING (exchange_code, ticker)
WHERE data_type = 'bulk_prices'
  AND exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY', 'GBOND')
  AND exchange_code NOT IN (SELECT exchange_code FROM dim_exchange WHERE is_blacklisted)
  AND NOT EXISTS (SELECT 1 FROM raw_price_daily r WHERE r.asset_id = o.asset_id AND r.date = b.date)
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival, entry_no) = 1
