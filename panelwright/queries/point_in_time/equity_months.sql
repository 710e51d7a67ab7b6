-- The equities' monthly total returns with their size and region.
-- uses: market_caps asset_regions
SELECT asset_id, month, region, return_pit, return_usd, mktcap_local, mktcap_beg
FROM compound_monthly_returns JOIN market_caps USING (asset_id, month)
JOIN dim_asset USING (asset_id) JOIN asset_regions USING (asset_id)
WHERE asset_class = 'equity'
