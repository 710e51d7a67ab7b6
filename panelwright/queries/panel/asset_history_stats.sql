-- uses: clean_prices
SELECT asset_id, exchange_code, min(date) AS first_date, max(date) AS last_date, count(*) AS n_obs,
       count(*) FILTER (return_flag = 'extreme') AS n_extreme, count(*) FILTER (return_flag = 'sentinel') AS n_sentinel
FROM clean_prices GROUP BY ALL
