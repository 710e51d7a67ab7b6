SELECT 'dim_exchange' AS table_name, count(*) AS n_rows FROM dim_exchange
UNION ALL SELECT 'dim_asset', count(*) FROM dim_asset
UNION ALL SELECT 'symbol_history', count(*) FROM symbol_history
UNION ALL SELECT 'raw_price_daily', count(*) FROM raw_price_daily
UNION ALL SELECT 'raw_price_staging', count(*) FROM raw_price_staging
UNION ALL SELECT 'raw_split', count(*) FROM raw_split
UNION ALL SELECT 'raw_dividend', count(*) FROM raw_dividend
UNION ALL SELECT 'raw_fundamental', count(*) FROM raw_fundamental
UNION ALL SELECT 'raw_fx_daily', count(*) FROM raw_fx_daily
UNION ALL SELECT 'factor_return', count(*) FROM factor_return
UNION ALL SELECT 'meta_download_log', count(*) FROM meta_download_log
UNION ALL SELECT 'landed_payload', count(*) FROM landed_payload
