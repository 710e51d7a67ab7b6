-- The factor region of each instrument.
SELECT asset_id, coalesce(factor_region, 'Global') AS region FROM dim_asset LEFT JOIN dim_exchange USING (exchange_code)
