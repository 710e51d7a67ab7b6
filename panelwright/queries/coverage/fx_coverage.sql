-- uses: currencies_in_use
SELECT coalesce(currency, base_currency) AS currency, coalesce(max(n_assets), 0) AS n_assets, count(date) AS n_rates,
       count(*) FILTER (quote_currency = 'USD') AS n_usd_rates, min(date) AS first_date, max(date) AS last_date,
       n_rates = 0 AS is_missing
FROM currencies_in_use FULL JOIN raw_fx_daily ON currency = base_currency GROUP BY 1
