-- uses: panel_returns
WITH limits AS (
    SELECT month, quantile_cont(return_local, 0.01) AS lower_limit, quantile_cont(return_local, 0.99) AS upper_limit
    FROM panel_returns GROUP BY month
)
SELECT *, CASE WHEN return_local < lower_limit THEN 'low' WHEN return_local > upper_limit THEN 'high' END AS tail
FROM panel_returns JOIN limits USING (month)
