-- uses: rolling_volatility rolling_correlation
WITH daily AS (
    SELECT *, rho_im * sigma_i / nullif(sigma_m, 0) AS unshrunk
    FROM market_days JOIN rolling_volatility USING (asset_id, date) JOIN rolling_correlation USING (asset_id, date)
)
SELECT asset_id, date_trunc('month', date)::DATE AS month, arg_max(0.6 * unshrunk + 0.4, date) AS beta_local,
       arg_max(unshrunk, date) AS beta_local_ts, arg_max(sigma_i, date) AS sigma_i, arg_max(sigma_m, date) AS sigma_m,
       arg_max(rho_im, date) AS rho_im, arg_max(n_daily, date) AS n_daily, arg_max(n_3day, date) AS n_3day
FROM daily GROUP BY ALL HAVING count(unshrunk) > 0
