SELECT count(*) AS price_rows, count(DISTINCT asset_id) AS price_assets, min(date) AS first_date,
       max(date) AS last_date, count(*) - count(close) AS null_close,
       count(*) - count(adjusted_close) AS null_adjusted_close,
       count(*) FILTER (adjusted_close <= 0) AS nonpositive_adjusted_close, count(*) - count(volume) AS null_volume
FROM raw_price_daily SEMI JOIN dim_asset USING (asset_id)
