-- The cleaned bars on their market's days, for instruments with at least 120 of them.
-- uses: clean_prices asset_regions market_series
SELECT * FROM clean_prices JOIN asset_regions USING (asset_id) JOIN market_series USING (region, date)
QUALIFY count(*) OVER (PARTITION BY asset_id) >= 120
