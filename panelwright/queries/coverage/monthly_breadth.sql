-- uses: panel_returns
SELECT month, count(DISTINCT asset_id) AS n_assets, row_number() OVER (ORDER BY n_assets DESC, month) = 1 AS is_peak
FROM panel_returns GROUP BY month
