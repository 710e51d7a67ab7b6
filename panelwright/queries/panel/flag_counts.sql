-- uses: clean_prices
SELECT exchange_code, count(*) AS n_rows, count(*) FILTER (return_flag = 'clean') AS n_clean,
       count(*) FILTER (return_flag = 'extreme') AS n_extreme, count(*) FILTER (return_flag = 'sentinel') AS n_sentinel
FROM clean_prices GROUP BY exchange_code
