SELECT coalesce(asset_class, '(all)') AS asset_class, count(*) FILTER (is_active) AS n_active,
       count(*) - n_active AS n_delisted, n_delisted / nullif(count(*), 0) AS delisted_share
FROM dim_asset a WHERE a.asset_class IN ('equity', 'etf', 'fund') GROUP BY ROLLUP (a.asset_class)
