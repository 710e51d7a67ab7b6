-- uses: monthly_panel
SELECT coalesce(exchange_code, '(all)') AS exchange_code, count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets,
       min(month) AS first_month, max(month) AS last_month, avg(return_local) AS mean_return,
       avg(beta_local) AS mean_beta, count(*) - count(return_local) AS null_returns,
       count(*) - count(beta_local) AS null_betas
FROM monthly_panel p GROUP BY ROLLUP (p.exchange_code)
