-- uses: equity_months delisting_returns
WITH sorted AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY month ORDER BY mktcap_beg, asset_id) - 1)
                  // count(*) OVER (PARTITION BY month) + 1)::INT AS decile
    FROM equity_months WHERE return_pit IS NOT NULL AND mktcap_beg IS NOT NULL
)
SELECT decile, count(*) AS n_rows, count(delisting_return) AS n_delistings, avg(s.return_pit) AS mean_return,
       avg(coalesce(adjusted_return, s.return_pit)) AS mean_adjusted_return, mean_adjusted_return - mean_return AS gap
FROM sorted s LEFT JOIN delisting_returns USING (asset_id, month) GROUP BY decile
