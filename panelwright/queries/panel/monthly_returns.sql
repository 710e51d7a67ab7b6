-- uses: clean_prices
SELECT asset_id, date_trunc('month', date)::DATE AS month, a.exchange_code, asset_class, currency,
       last(adjusted_close ORDER BY date) / first(adjusted_close ORDER BY date) - 1 AS return_local,
       median(close) AS median_price_local, avg(volume) AS mean_volume, count(*)::INT AS trading_days
FROM clean_prices JOIN dim_asset a USING (asset_id) GROUP BY ALL
