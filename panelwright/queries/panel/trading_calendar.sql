WITH traded AS (
    SELECT DISTINCT a.exchange_code, date FROM raw_price_daily JOIN dim_asset a USING (asset_id)
    WHERE a.exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY')
), days AS (
    SELECT exchange_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM traded GROUP BY exchange_code
)
SELECT d.exchange_code, d.date, t.date IS NOT NULL AS is_trading_day
FROM days d LEFT JOIN traded t ON t.exchange_code = d.exchange_code AND t.date = d.date
