-- uses: compound_monthly_returns
SELECT a.asset_id, delist_date,
       CASE WHEN realized_return IS NOT NULL THEN realized_return
            WHEN delist_reason = 'performance' THEN if(venue IN ('NASDAQ', 'OTC'), -0.55, -0.30)
       END AS delisting_return,
       CASE WHEN realized_return IS NOT NULL THEN 'realized' WHEN delist_reason = 'performance' THEN 'imputed'
            ELSE 'missing' END AS delisting_flag,
       month, return_pit,
       CASE WHEN month IS NOT NULL AND coalesce(return_pit, delisting_return) IS NOT NULL
            THEN (1 + coalesce(return_pit, 0)) * (1 + coalesce(delisting_return, 0)) - 1 END AS adjusted_return
FROM dim_asset a ASOF LEFT JOIN compound_monthly_returns m ON a.asset_id = m.asset_id AND delist_date >= month
WHERE delist_date IS NOT NULL
