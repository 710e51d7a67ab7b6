-- uses: monthly_betas
WITH days AS (
    SELECT *, if(count(daily_return) OVER three = 3, sum(ln(1 + daily_return)) OVER three, NULL) AS r3_stock
    FROM clean_prices JOIN market_series USING (date) WHERE region = 'Global'
    WINDOW three AS (PARTITION BY asset_id ORDER BY date ROWS 2 PRECEDING)
), daily AS (
    SELECT asset_id, date,
           if(count(daily_return) OVER one_year >= 120, stddev_samp(daily_return - rf) OVER one_year, NULL) AS sigma_i,
           if(count(r3_stock + r3_mkt) OVER five_years >= 750,
              nullif(corr(r3_stock, r3_mkt) OVER five_years, 'NaN'), NULL) AS rho,
           rho * sigma_i / nullif(sigma_m, 0) AS unshrunk
    FROM days
    WINDOW one_year AS (PARTITION BY asset_id ORDER BY date ROWS 251 PRECEDING),
           five_years AS (PARTITION BY asset_id ORDER BY date ROWS 1259 PRECEDING)
), world AS (
    SELECT asset_id, date_trunc('month', date)::DATE AS month, arg_max(0.6 * unshrunk + 0.4, date) AS beta_global,
           arg_max(unshrunk, date) AS beta_global_ts, arg_max(rho, date) AS rho_global
    FROM daily GROUP BY ALL HAVING count(unshrunk) > 0
)
SELECT world.*, beta_local FROM world LEFT JOIN monthly_betas USING (asset_id, month)
