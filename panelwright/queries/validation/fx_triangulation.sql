-- uses: clean_fx
SELECT c.date, c.base_currency, c.quote_currency, c.rate AS direct_rate, b.rate / q.rate AS implied_rate,
       direct_rate / implied_rate - 1 AS residual, coalesce(abs(residual) > 0.001, false) AS is_off
FROM clean_fx c
LEFT JOIN clean_fx b ON b.date = c.date AND b.base_currency = c.base_currency AND b.quote_currency = 'USD'
LEFT JOIN clean_fx q ON q.date = c.date AND q.base_currency = c.quote_currency AND q.quote_currency = 'USD'
WHERE 'USD' NOT IN (c.base_currency, c.quote_currency)
