-- uses: raw_price_profile corporate_action_profile missing_fx clean_prices
WITH metrics AS (
    SELECT * FROM (
        UNPIVOT (SELECT * EXCLUDE (first_date, last_date) FROM raw_price_profile)
        ON COLUMNS(*) INTO NAME metric VALUE n)
    UNION ALL SELECT * FROM (UNPIVOT corporate_action_profile ON COLUMNS(*) INTO NAME metric VALUE n)
    UNION ALL SELECT 'clean_rows', count(*) FROM clean_prices WHERE return_flag = 'clean'
    UNION ALL SELECT 'extreme_rows', count(*) FROM clean_prices WHERE return_flag = 'extreme'
    UNION ALL SELECT 'sentinel_rows', count(*) FROM clean_prices WHERE return_flag = 'sentinel'
    UNION ALL SELECT 'missing_fx', count(*) FROM missing_fx
), graded AS (
    SELECT *, (metric IN ('null_adjusted_close', 'sentinel_dividends', 'missing_fx') AND n > 0)
              OR (metric = 'nonpositive_adjusted_close' AND n > 100) AS is_issue
    FROM metrics
)
SELECT * FROM graded UNION ALL SELECT 'issues', count(*), count(*) > 0 FROM graded WHERE is_issue
