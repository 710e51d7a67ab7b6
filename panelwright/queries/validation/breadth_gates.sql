-- uses: asset_history_stats trading_calendar
WITH expected AS (
    SELECT c.exchange_code, date_trunc('month', date)::DATE AS month,
           count(asset_id) FILTER (is_trading_day) AS n_expected
    FROM trading_calendar c
    LEFT JOIN asset_history_stats s ON s.exchange_code = c.exchange_code AND date BETWEEN first_date AND last_date
    GROUP BY ALL
)
SELECT e.exchange_code, month, count(DISTINCT asset_id) AS n_assets, count(asset_id) AS n_bars,
       count(*) FILTER (return_flag = 'sentinel') / nullif(n_bars, 0) AS sentinel_share, n_expected,
       (n_expected - n_bars) / nullif(n_expected, 0) AS gap_share, n_assets >= 10 AS passed
FROM expected e LEFT JOIN clean_prices p ON p.exchange_code = e.exchange_code AND date_trunc('month', date) = month
GROUP BY e.exchange_code, month, n_expected
