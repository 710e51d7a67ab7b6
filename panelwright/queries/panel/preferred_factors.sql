-- Each factor's value from the three-factor model, else from the five-factor one.
SELECT frequency, region, date, factor_name, first(value ORDER BY model) AS value
FROM factor_return WHERE model IN ('FF3', 'FF5') AND value IS NOT NULL AND (frequency = 'daily' OR day(date) = 1)
GROUP BY ALL
