-- uses: static_screens dynamic_screens market_caps monthly_betas delisting_returns align_factors
WITH flags AS (
    SELECT asset_id, date_trunc('month', date)::DATE AS month, bit_or(screen_flags) AS screen_flags
    FROM dynamic_screens GROUP BY ALL
)
SELECT asset_id, month, exchange_code, m.return_pit, return_usd, mktcap_beg, beta_local, delisting_return,
       delisting_flag, same_month_value AS mkt_rf, known_value AS mkt_rf_known, screen_flags,
       m.return_pit IS NOT NULL AND mktcap_beg IS NOT NULL AS in_clean_view
FROM compound_monthly_returns m JOIN static_screens USING (asset_id) JOIN dim_asset USING (asset_id)
JOIN market_caps USING (asset_id, month) JOIN flags USING (asset_id, month) JOIN align_factors USING (asset_id, month)
LEFT JOIN monthly_betas USING (asset_id, month) LEFT JOIN delisting_returns USING (asset_id, month)
WHERE is_common_equity AND factor_name = 'mkt_rf'
