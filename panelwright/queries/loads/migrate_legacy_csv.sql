-- uses: legacy_lines asset_classes
WITH instruments AS (
    SELECT arrival, line_no, 'US:' || cell['Code'] || ':' || coalesce(asset_class, 'other') AS asset_id,
           cell['Name'] AS name, coalesce(lower(cell['is_delisted']) <> 'true', true) AS is_active
    FROM legacy_lines LEFT JOIN asset_classes ON vendor_type = cell['Type'] WHERE data_type = 'legacy_universe'
), added AS (
    SELECT 'dim_asset' AS target, * FROM instruments ANTI JOIN dim_asset USING (asset_id)
    UNION ALL BY NAME
    SELECT 'raw_price_daily' AS target, arrival, line_no, asset_id, date, close, adjusted_close, volume
    FROM legacy_lines ANTI JOIN raw_price_daily USING (asset_id, date)
    WHERE data_type = 'legacy_prices' AND date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'raw_split' AS target, arrival, line_no, asset_id, date, cell['split_ratio'] AS split_ratio
    FROM legacy_lines ANTI JOIN raw_split USING (asset_id, date) WHERE data_type = 'legacy_splits' AND date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'raw_dividend' AS target, arrival, line_no, asset_id, date, value
    FROM legacy_lines ANTI JOIN raw_dividend USING (asset_id, date, value)
    WHERE data_type = 'legacy_dividends' AND date IS NOT NULL AND value IS NOT NULL
)
SELECT target, asset_id, date, name, is_active, close, adjusted_close, volume, split_ratio, value
FROM added WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target, asset_id, date, value ORDER BY arrival, line_no) = 1
