WITH latest AS (
    SELECT * FROM raw_price_staging QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival DESC) = 1
), fields AS (
    SELECT asset_id, date, unnest(['open', 'high', 'low', 'close', 'adjusted_close', 'volume']) AS field,
           unnest([p.open, p.high, p.low, p.close, p.adjusted_close, p.volume]) AS stored_value,
           unnest([s.open, s.high, s.low, s.close, s.adjusted_close, s.volume]) AS staged_value, arrival
    FROM raw_price_daily p JOIN latest s USING (asset_id, date)
)
SELECT * FROM fields WHERE stored_value IS DISTINCT FROM staged_value
