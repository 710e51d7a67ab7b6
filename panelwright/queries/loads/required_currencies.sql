-- uses: currencies_in_use
WITH core AS (
    SELECT unnest(string_split(
        'EUR GBP JPY CHF CAD AUD NZD SEK NOK DKK HKD SGD KRW TWD INR BRL ZAR MXN TRY PLN CZK HUF '
        || 'ILS SAR AED THB MYR IDR PHP CNY RUB CLP COP PEN ARS EGP NGN KES PKR BDT LKR VND QAR KWD', ' ')) AS currency,
        true AS is_core
)
SELECT currency, coalesce(is_core, false) AS is_core, coalesce(n_assets, 0) AS n_assets
FROM core FULL JOIN currencies_in_use USING (currency)
