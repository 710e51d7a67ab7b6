-- uses: currency_returns monthly_betas monthly_risk_free
SELECT asset_id, month, exchange_code, asset_class, m.currency, m.return_local,
       m.return_local - coalesce(risk_free, 0) AS excess_return_local, return_usd,
       return_usd - coalesce(risk_free, 0) AS excess_return_usd, return_eur, return_eur AS excess_return_eur,
       beta_local, beta_local_ts, sigma_i, sigma_m, rho_im, NULL::DOUBLE AS beta_global, median_price_local,
       mean_volume, trading_days, NULL::DOUBLE AS turnover_ratio, n_daily, n_3day,
       CASE WHEN beta_local IS NULL THEN 'no_beta' WHEN abs(m.return_local) > 2 THEN 'extreme'
            WHEN trading_days < 10 THEN 'thin' ELSE 'clean' END AS data_quality_flag
FROM monthly_returns m JOIN currency_returns USING (asset_id, month) JOIN asset_regions USING (asset_id)
LEFT JOIN monthly_betas USING (asset_id, month) LEFT JOIN monthly_risk_free USING (region, month)
WHERE exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY')
