-- uses: clean_fx
SELECT base_currency AS currency, date_trunc('month', date)::DATE AS month,
       last(rate ORDER BY date) / first(rate ORDER BY date) - 1 AS fx_return
FROM clean_fx WHERE quote_currency = 'USD' GROUP BY ALL
