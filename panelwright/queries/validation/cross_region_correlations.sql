-- uses: dynamic_screens
WITH days AS (
    SELECT region, date, avg(daily_return) AS r
    FROM dynamic_screens JOIN dim_asset USING (asset_id) JOIN dim_exchange USING (exchange_code)
    WHERE asset_class = 'equity' AND screen_flags = 0 AND daily_return IS NOT NULL AND isodow(date) <= 5
      AND region IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT a.region AS region_a, b.region AS region_b, date, r, unnest([-1, 0, 1]) AS lag_days
    FROM days a JOIN (SELECT DISTINCT region FROM days) b ON a.region < b.region
), fits AS (
    SELECT region_a, region_b, lag_days, count(b.r) AS n_pairs,
           if(count(b.r) >= 3, nullif(corr(a.r, b.r), 'NaN'), NULL) AS correlation
    FROM wanted a LEFT JOIN days b
      ON b.region = region_b AND b.date = a.date - lag_days * if(isodow(a.date) - lag_days IN (0, 6), 3, 1)
    GROUP BY ALL
)
SELECT *, if(count(correlation) OVER two = 3, sum(correlation) OVER two, NULL) AS summed_correlation
FROM fits WINDOW two AS (PARTITION BY region_a, region_b)
