WITH splits AS (SELECT * FROM raw_split SEMI JOIN dim_asset USING (asset_id))
SELECT (SELECT count(*) FROM splits) AS split_events, (SELECT count(DISTINCT asset_id) FROM splits) AS split_assets,
       count(*) AS dividend_events, count(DISTINCT asset_id) AS dividend_assets,
       count(*) FILTER (value > 99000) AS sentinel_dividends
FROM raw_dividend SEMI JOIN dim_asset USING (asset_id)
