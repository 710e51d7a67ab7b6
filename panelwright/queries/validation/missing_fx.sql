-- uses: currencies_in_use
SELECT * FROM currencies_in_use WHERE currency NOT IN (SELECT base_currency FROM raw_fx_daily)
