WITH counts AS (
    SELECT 'all' AS scope, 'all' AS label, count(*) AS n_total, count(*) FILTER (is_active) AS n_active FROM dim_asset
    UNION ALL
    SELECT 'asset_class', coalesce(asset_class, '(none)'), count(*), count(*) FILTER (is_active)
    FROM dim_asset GROUP BY ALL
    UNION ALL
    (SELECT 'exchange', exchange_code, count(*), count(*) FILTER (is_active)
     FROM dim_asset GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 20)
)
SELECT *, n_total - n_active AS n_inactive FROM counts
