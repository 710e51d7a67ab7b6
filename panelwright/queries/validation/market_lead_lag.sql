-- uses: value_weighted_returns preferred_factors
WITH fits AS (
    SELECT v.region, lag_months, count(value) AS n_pairs,
           if(n_pairs >= 3, nullif(corr(vw_return, value), 'NaN'), NULL) AS correlation
    FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS lag_months FROM value_weighted_returns) v
    LEFT JOIN preferred_factors f
           ON f.region = v.region AND f.date = month - to_months(lag_months)
          AND frequency = 'monthly' AND factor_name = 'mkt_rf'
    GROUP BY v.region, lag_months
)
SELECT *, correlation IS NOT NULL
          AND row_number() OVER (PARTITION BY region ORDER BY correlation DESC NULLS LAST, lag_months) = 1 AS is_best
FROM fits
