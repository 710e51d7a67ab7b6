-- uses: signal_returns
WITH published AS (
    SELECT factor_name AS published_factor, region, date AS month, first(value ORDER BY model) AS value
    FROM factor_return WHERE frequency = 'monthly' AND value IS NOT NULL GROUP BY ALL
)
SELECT signal, region, published_factor, count(*) AS n_months, avg(n_assets) AS mean_assets,
       avg(own_return) AS mean_return, avg(own_return) / (stddev_samp(own_return) / sqrt(count(*))) AS t_statistic,
       count(value) AS n_pairs, avg(value) AS published_mean_return, avg(own_return - value) AS mean_difference,
       if(count(value) >= 3, nullif(corr(own_return, value), 'NaN'), NULL) AS correlation
FROM signal_returns
JOIN (VALUES ('size', 'smb'), ('value', 'hml'), ('momentum', 'umd'), ('profitability', 'rmw'), ('investment', 'cma'))
     AS factors(signal, published_factor) USING (signal)
LEFT JOIN published USING (published_factor, region, month)
GROUP BY ALL
