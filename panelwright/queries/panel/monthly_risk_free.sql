-- uses: preferred_factors
SELECT region, date_trunc('month', date)::DATE AS month, sum(value) AS risk_free
FROM preferred_factors WHERE frequency = 'daily' AND factor_name = 'rf' GROUP BY ALL
