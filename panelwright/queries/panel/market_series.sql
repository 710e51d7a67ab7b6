-- uses: preferred_factors
WITH market AS (SELECT * FROM preferred_factors WHERE frequency = 'daily' AND factor_name = 'mkt_rf'),
regions AS (
    SELECT region, region NOT IN (SELECT region FROM market) AS borrowed
    FROM (SELECT factor_region AS region FROM dim_exchange WHERE factor_region IS NOT NULL UNION SELECT 'Global')
), days AS (
    SELECT r.region, m.date, m.value AS mkt_rf, coalesce(f.value, 0) AS rf, borrowed
    FROM regions r JOIN market m ON m.region = if(borrowed, 'Global', r.region)
    LEFT JOIN preferred_factors f
           ON f.region = r.region AND f.date = m.date AND f.frequency = 'daily' AND f.factor_name = 'rf'
), grown AS (SELECT *, ln(if(1 + mkt_rf + rf > 0, 1 + mkt_rf + rf, NULL)) AS growth FROM days)
SELECT * EXCLUDE (growth), if(count(growth) OVER three = 3, sum(growth) OVER three, NULL) AS r3_mkt,
       if(count(*) OVER one_year >= 120, stddev_samp(mkt_rf) OVER one_year, NULL) AS sigma_m
FROM grown
WINDOW three AS (PARTITION BY region ORDER BY date ROWS 2 PRECEDING),
       one_year AS (PARTITION BY region ORDER BY date ROWS 251 PRECEDING)
