SELECT date, base_currency, quote_currency, close AS rate,
       ln(close / lag(close) OVER (PARTITION BY base_currency, quote_currency ORDER BY date)) AS log_return
FROM raw_fx_daily WHERE close > 0 AND isfinite(close)
