-- uses: dynamic_screens
WITH bars AS (
    SELECT asset_id, date, if(isfinite(close), close, NULL) AS close,
           if(isfinite(adjusted_close), adjusted_close, NULL) AS adjusted_close
    FROM raw_price_daily
), firsts AS (
    SELECT asset_id, min(date) AS first_date FROM clean_prices GROUP BY ALL
)
SELECT asset_id, date, exchange_code,
       CASE WHEN exchange_code IS NULL THEN 'unknown_instrument'
            WHEN close IS NULL OR adjusted_close IS NULL THEN 'missing_price'
            WHEN close <= 0 OR adjusted_close <= 0 THEN 'non_positive_price'
            WHEN screen_flags & 16 > 0 THEN 'sentinel'
            WHEN screen_flags & 2 > 0 THEN 'reversal'
            WHEN date = first_date THEN 'first_bar' END AS rule,
       CASE WHEN screen_flags IS NULL THEN 'removed' WHEN rule = 'first_bar' THEN 'no_return'
            ELSE 'screened' END AS outcome,
       close, adjusted_close
FROM bars LEFT JOIN dim_asset USING (asset_id) LEFT JOIN firsts USING (asset_id)
LEFT JOIN dynamic_screens USING (asset_id, date)
WHERE rule IS NOT NULL
