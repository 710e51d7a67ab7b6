-- uses: clean_prices stream_clean_prices
SELECT * FROM clean_prices WHERE exchange_code <> 'US'
UNION ALL
SELECT * FROM stream_clean_prices WHERE exchange_code = 'US'
