-- uses: monthly_panel
WITH members AS (
    SELECT p.month, p.excess_return_usd, prior.beta_local AS signal,
           5 * (row_number() OVER (PARTITION BY p.month ORDER BY prior.beta_local, p.asset_id) - 1)
               // count(*) OVER (PARTITION BY p.month) + 1 AS quintile
    FROM monthly_panel p
    JOIN monthly_panel prior ON prior.asset_id = p.asset_id AND prior.month = p.month - INTERVAL 1 MONTH
    WHERE p.asset_class = 'equity' AND p.excess_return_usd IS NOT NULL AND p.return_local BETWEEN -1 AND 2
      AND prior.beta_local IS NOT NULL
)
SELECT month, quintile::INT AS quintile, count(*) AS n_assets, avg(signal) AS mean_beta,
       avg(excess_return_usd) AS mean_excess_return
FROM members GROUP BY ALL
