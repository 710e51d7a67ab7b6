-- uses: trading_calendar
SELECT exchange_code, date, if(is_trading_day, 'unexpected_bars', 'no_bars') AS divergence,
       (SELECT count(*) FROM raw_price_daily p JOIN dim_asset a USING (asset_id)
        WHERE a.exchange_code = c.exchange_code AND p.date = c.date) AS n_bars
FROM trading_calendar c JOIN dim_exchange USING (exchange_code)
WHERE holidays IS NOT NULL AND is_trading_day <> (isodow(date) <= 5 AND NOT list_contains(holidays, date))
