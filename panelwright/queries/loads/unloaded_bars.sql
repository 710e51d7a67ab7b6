-- The new bars in the first non-empty price response of each instrument that is not logged as done.
-- uses: payload_bars
SELECT a.asset_id, date, a.exchange_code, open, high, low, close, adjusted_close, volume
FROM payload_bars b JOIN dim_asset a ON a.asset_id = b.source_key
WHERE arrival IN (
        SELECT min(arrival) FROM array_payloads WHERE data_type = 'prices' AND len(items) > 0 GROUP BY source_key)
  AND date BETWEEN DATE '1985-01-01' AND DATE '2025-12-31'
  AND NOT EXISTS (
        SELECT 1 FROM meta_download_log l WHERE l.asset_id = a.asset_id AND l.data_type = 'prices' AND status = 'ok')
  AND NOT EXISTS (SELECT 1 FROM raw_price_daily r WHERE r.asset_id = a.asset_id AND r.date = b.date)
QUALIFY row_number() OVER (PARTITION BY a.asset_id, date ORDER BY entry_no) = 1
