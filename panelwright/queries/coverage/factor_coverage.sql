SELECT region, model, frequency, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM factor_return GROUP BY ALL
