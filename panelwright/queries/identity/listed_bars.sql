-- Every cleaned bar with its listing and its USD values.
-- uses: listing_intervals usd_prices
SELECT listing_id, start_date, date, daily_return, close_usd, dollar_volume
FROM clean_prices JOIN usd_prices USING (asset_id, date) JOIN listing_intervals USING (asset_id)
WHERE date BETWEEN start_date AND end_date
