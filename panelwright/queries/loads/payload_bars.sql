-- The dated bars of all price, bulk and rate responses.
-- uses: payload_entries
SELECT arrival, entry_no, data_type, exchange_code, source_key, entry ->> 'code' AS ticker, date,
       try_cast(regexp_extract(entry ->> 'open', '^[-+.\deE]+$') AS DOUBLE) AS open,
       try_cast(regexp_extract(entry ->> 'high', '^[-+.\deE]+$') AS DOUBLE) AS high,
       try_cast(regexp_extract(entry ->> 'low', '^[-+.\deE]+$') AS DOUBLE) AS low,
       try_cast(regexp_extract(entry ->> 'close', '^[-+.\deE]+$') AS DOUBLE) AS close,
       try_cast(regexp_extract(entry ->> 'adjusted_close', '^[-+.\deE]+$') AS DOUBLE) AS adjusted_close,
       try_cast(trunc(try_cast(regexp_extract(entry ->> 'volume', '^[-+.\deE]+$') AS DOUBLE)) AS BIGINT) AS volume
FROM payload_entries
WHERE data_type IN ('prices', 'bulk_prices', 'fx') AND date IS NOT NULL
