-- uses: monthly_returns
SELECT 'duplicate_key' AS check_name, 'raw_price_daily' AS table_name,
       count(*) - count(DISTINCT (asset_id, date)) AS n_violations FROM raw_price_daily
UNION ALL SELECT 'duplicate_key', 'raw_price_staging', count(*) - count(DISTINCT (asset_id, date))
          FROM raw_price_staging
UNION ALL SELECT 'duplicate_key', 'raw_split', count(*) - count(DISTINCT (asset_id, date)) FROM raw_split
UNION ALL SELECT 'duplicate_key', 'raw_dividend', count(*) - count(DISTINCT (asset_id, date, value)) FROM raw_dividend
UNION ALL SELECT 'duplicate_key', 'raw_fx_daily', count(*) - count(DISTINCT (date, base_currency, quote_currency))
          FROM raw_fx_daily
UNION ALL SELECT 'duplicate_key', 'monthly_returns', count(*) - count(DISTINCT (asset_id, month)) FROM monthly_returns
UNION ALL SELECT 'orphan', 'raw_price_daily', count(*) FROM raw_price_daily ANTI JOIN dim_asset USING (asset_id)
UNION ALL SELECT 'orphan', 'raw_price_staging', count(*) FROM raw_price_staging ANTI JOIN dim_asset USING (asset_id)
UNION ALL SELECT 'orphan', 'raw_split', count(*) FROM raw_split ANTI JOIN dim_asset USING (asset_id)
UNION ALL SELECT 'orphan', 'raw_dividend', count(*) FROM raw_dividend ANTI JOIN dim_asset USING (asset_id)
UNION ALL SELECT 'orphan', 'raw_fundamental', count(*) FROM raw_fundamental ANTI JOIN dim_asset USING (asset_id)
UNION ALL SELECT 'orphan', 'dim_asset', count(*) FROM dim_asset ANTI JOIN dim_exchange USING (exchange_code)
UNION ALL SELECT 'missing_month', 'monthly_returns', coalesce(sum(step - 1), 0)::BIGINT
          FROM (SELECT date_diff('month', lag(month) OVER (PARTITION BY asset_id ORDER BY month), month) AS step
                FROM monthly_returns)
UNION ALL SELECT 'null_core', 'raw_price_daily', count(*) FROM raw_price_daily
          WHERE close IS NULL OR adjusted_close IS NULL
