-- uses: payload_bars required_currencies
WITH sent AS (
    SELECT arrival, entry_no, date, currency AS base_currency, 'USD' AS quote_currency,
           open, high, low, close, adjusted_close, volume, false AS inverted
    FROM payload_bars JOIN required_currencies ON source_key = currency || '-USD' WHERE data_type = 'fx'
    UNION ALL
    SELECT arrival, entry_no, date, currency, 'USD', if(open = 0, 0, 1 / open), if(low = 0, 0, 1 / low),
           if(high = 0, 0, 1 / high), if(close = 0, 0, 1 / close), if(adjusted_close = 0, 0, 1 / adjusted_close),
           volume, true
    FROM payload_bars JOIN required_currencies ON source_key = 'USD-' || currency
    WHERE data_type = 'fx'
      AND currency || '-USD' NOT IN (SELECT source_key FROM array_payloads WHERE data_type = 'fx' AND len(items) > 0)
)
SELECT * EXCLUDE (arrival, entry_no) FROM sent ANTI JOIN raw_fx_daily USING (date, base_currency, quote_currency)
WHERE date BETWEEN DATE '1985-01-01' AND DATE '2025-12-31'
QUALIFY row_number() OVER (PARTITION BY date, base_currency ORDER BY arrival, entry_no) = 1
