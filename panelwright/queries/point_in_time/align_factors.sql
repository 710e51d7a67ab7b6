-- uses: monthly_returns asset_regions preferred_factors
WITH published AS (SELECT * FROM preferred_factors WHERE frequency = 'monthly'),
wanted AS (
    SELECT asset_id, month, unnest(['mkt_rf', 'smb', 'hml', 'rf']) AS factor_name, region
    FROM monthly_returns JOIN asset_regions USING (asset_id)
)
SELECT w.*, same.value AS same_month_value, known.date AS known_month, known.value AS known_value
FROM wanted w
LEFT JOIN published same ON same.region = w.region AND same.factor_name = w.factor_name AND same.date = month
ASOF LEFT JOIN published known ON known.region = w.region AND known.factor_name = w.factor_name AND month > known.date
