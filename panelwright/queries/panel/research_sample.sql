-- uses: monthly_panel
SELECT asset_id, month, return_local, beta_local, median_price_local, mean_volume, trading_days
FROM monthly_panel
WHERE exchange_code = 'US' AND month >= DATE '2020-01-01'
  AND data_quality_flag IN ('clean', 'no_beta') AND return_local BETWEEN -1 AND 2
