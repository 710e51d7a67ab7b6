-- uses: clean_fx
WITH RECURSIVE quotes AS (
    SELECT date, base_currency AS currency, quote_currency AS onward, rate AS worth
    FROM clean_fx WHERE base_currency <> quote_currency
), steps AS (
    SELECT * FROM quotes
    UNION ALL
    SELECT * FROM (SELECT date, onward AS currency, currency AS onward, 1 / worth FROM quotes)
    ANTI JOIN quotes USING (date, currency, onward)
), routes AS (
    SELECT date, [currency, 'USD'] AS stops, worth FROM steps WHERE onward = 'USD'
    UNION ALL
    SELECT r.date, list_prepend(currency, stops), s.worth * r.worth
    FROM routes r JOIN steps s ON s.date = r.date AND onward = stops[1] AND NOT list_contains(stops, currency)
)
SELECT q.date, currency, worth AS usd_rate, (len(stops) - 1)::INT AS n_steps, array_to_string(stops, '>') AS route
FROM (SELECT DISTINCT date, currency FROM steps WHERE currency <> 'USD') q
LEFT JOIN routes r ON r.date = q.date AND stops[1] = currency
QUALIFY row_number() OVER (PARTITION BY q.date, currency ORDER BY len(stops), stops) = 1
