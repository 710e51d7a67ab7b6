SELECT asset_id, date, a.exchange_code, open, high, low, close, adjusted_close, volume,
       adjusted_close / lag(adjusted_close) OVER life - 1 AS daily_return,
       ln(adjusted_close / lag(adjusted_close) OVER life) AS log_return,
       CASE WHEN close > 99000 OR adjusted_close > 99000 THEN 'sentinel' WHEN abs(daily_return) > 2 THEN 'extreme'
            ELSE 'clean' END AS return_flag
FROM raw_price_daily JOIN dim_asset a USING (asset_id)
WHERE close > 0 AND adjusted_close > 0 AND isfinite(close) AND isfinite(adjusted_close)
WINDOW life AS (PARTITION BY asset_id ORDER BY date)
