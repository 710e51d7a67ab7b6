-- uses: monthly_panel
SELECT p.exchange_code, month,
       (row_number() OVER (PARTITION BY p.exchange_code, month ORDER BY return_local DESC, asset_id))::INT AS place,
       asset_id, name, return_local, beta_local, median_price_local, mean_volume
FROM monthly_panel p JOIN dim_asset USING (asset_id)
WHERE data_quality_flag IN ('clean', 'no_beta') AND return_local BETWEEN -1 AND 2
QUALIFY place <= 5
