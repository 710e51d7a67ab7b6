-- The currencies that instruments need a USD rate of.
SELECT CASE currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE currency END AS currency, count(*) AS n_assets
FROM dim_asset WHERE dim_asset.currency NOT IN ('', 'USD') GROUP BY 1
