SELECT 'split' AS action, date, split_ratio, name
FROM raw_split JOIN dim_asset USING (asset_id) WHERE asset_id = 'US:ZQXA:equity'
UNION ALL BY NAME
SELECT 'dividend' AS action, date, value, currency
FROM raw_dividend WHERE asset_id = 'US:ZQXA:equity' AND date >= DATE '2020-01-01'
