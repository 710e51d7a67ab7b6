-- uses: market_days
SELECT asset_id, date, daily_return - rf AS ret_excess, (count(ret_excess) OVER one_year)::INT AS n_daily,
       if(n_daily >= 120, stddev_samp(ret_excess) OVER one_year, NULL) AS sigma_i
FROM market_days WINDOW one_year AS (PARTITION BY asset_id ORDER BY date ROWS 251 PRECEDING)
