-- uses: clean_prices
WITH revised AS (
    SELECT * FROM (SELECT * FROM raw_price_daily UNION ALL BY NAME SELECT * FROM raw_price_staging)
    QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival DESC NULLS LAST) = 1
), rebuilt AS (
    SELECT asset_id, date, a.exchange_code, open, high, low, close, adjusted_close, volume,
           adjusted_close / lag(adjusted_close) OVER life - 1 AS daily_return,
           ln(adjusted_close / lag(adjusted_close) OVER life) AS log_return,
           CASE WHEN close > 99000 OR adjusted_close > 99000 THEN 'sentinel' WHEN abs(daily_return) > 2 THEN 'extreme'
                ELSE 'clean' END AS return_flag
    FROM revised JOIN dim_asset a USING (asset_id)
    WHERE close > 0 AND adjusted_close > 0 AND isfinite(close) AND isfinite(adjusted_close)
    WINDOW life AS (PARTITION BY asset_id ORDER BY date)
), builds AS (
    SELECT * REPLACE (if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
                      if(isfinite(low), low, NULL) AS low)
    FROM (SELECT *, false AS is_new FROM clean_prices UNION ALL SELECT *, true FROM rebuilt)
)
SELECT asset_id, date, coalesce(n.exchange_code, o.exchange_code) AS exchange_code,
       CASE WHEN o.close IS NULL THEN 'added' WHEN n.close IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change = 'changed', concat_ws(',',
           if(o.open IS DISTINCT FROM n.open, 'open', NULL),
           if(o.high IS DISTINCT FROM n.high, 'high', NULL),
           if(o.low IS DISTINCT FROM n.low, 'low', NULL),
           if(o.close <> n.close, 'close', NULL),
           if(o.adjusted_close <> n.adjusted_close, 'adjusted_close', NULL),
           if(o.volume IS DISTINCT FROM n.volume, 'volume', NULL),
           if(abs(coalesce(o.daily_return, -9999) - coalesce(n.daily_return, -9999)) > 1e-12, 'daily_return', NULL),
           if(abs(coalesce(o.log_return, -9999) - coalesce(n.log_return, -9999)) > 1e-12, 'log_return', NULL),
           if(o.return_flag <> n.return_flag, 'return_flag', NULL)), NULL) AS changed_columns,
       o.daily_return AS old_return, n.daily_return AS new_return
FROM (FROM builds WHERE NOT is_new) o FULL JOIN (FROM builds WHERE is_new) n USING (asset_id, date)
WHERE changed_columns IS DISTINCT FROM ''
