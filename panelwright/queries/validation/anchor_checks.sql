-- uses: market_lead_lag
WITH split_day AS (
    SELECT * FROM total_return_index JOIN priced_bars USING (asset_id, date)
    WHERE asset_id = 'US:ZQXA:equity' AND date >= DATE '2024-08-12' ORDER BY date LIMIT 1
), anchors AS (
    SELECT 'crash_month' AS anchor, max(value) AS observed, abs(max(value) + 0.1335) <= 0.01 AS passed
    FROM factor_return
    WHERE frequency = 'monthly' AND region = 'US' AND model = 'FF3' AND factor_name = 'mkt_rf'
      AND date = DATE '2020-03-01'
    UNION ALL SELECT 'split_date', max(split_factor), abs(max(split_factor) - 4) <= 1e-9 FROM split_day
    UNION ALL SELECT 'split_return', max(return_pit), max(abs(return_pit - return_vendor)) <= 0.01 FROM split_day
    UNION ALL SELECT 'market_alignment', max(correlation), max(correlation) >= 0.95
              FROM market_lead_lag WHERE region = 'US' AND lag_months = 0
)
SELECT anchor, observed, coalesce(passed, false) AS passed FROM anchors
