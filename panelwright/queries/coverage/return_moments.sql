-- uses: panel_returns
SELECT count(*) AS n, avg(return_local) AS mean, stddev_pop(return_local) AS std,
       nullif(skewness(return_local), 'NaN') AS skewness, kurtosis(return_local) AS excess_kurtosis
FROM panel_returns WHERE return_local BETWEEN -1 AND 2
