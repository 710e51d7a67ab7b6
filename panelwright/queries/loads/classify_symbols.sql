-- uses: payload_entries asset_classes
WITH listed AS (
    SELECT arrival, entry_no, exchange_code, entry, entry ->> 'Code' AS ticker,
           data_type = 'symbols_active' AS is_active,
           exchange_code IN ('FOREX', 'CC', 'INDX', 'GBOND') AS special,
           CASE exchange_code WHEN 'FOREX' THEN 'Currency' WHEN 'CC' THEN 'Crypto'
                WHEN 'INDX' THEN coalesce(entry ->> 'Type', 'Index')
                WHEN 'GBOND' THEN coalesce(entry ->> 'Type', 'Bond') ELSE entry ->> 'Type' END AS vendor_type
    FROM payload_entries
    WHERE data_type IN ('symbols_active', 'symbols_delisted')
      AND exchange_code NOT IN ('COMM', 'BOND', 'MONEY')
      AND exchange_code IN (SELECT exchange_code FROM dim_exchange)
      AND exchange_code IN (SELECT exchange_code FROM array_payloads WHERE data_type = 'symbols_active')
), classed AS (
    SELECT l.*, if(exchange_code = 'INDX', 'index', coalesce(c.asset_class, 'other')) AS asset_class
    FROM listed l LEFT JOIN asset_classes c USING (vendor_type)
    WHERE ticker <> '' AND (is_active OR (NOT special AND NOT EXISTS (
        SELECT 1 FROM listed a WHERE a.is_active AND a.exchange_code = l.exchange_code AND a.ticker = l.ticker)))
)
SELECT arrival, entry_no, exchange_code || ':' || ticker || ':' || asset_class AS asset_id, ticker, exchange_code,
       if(special, NULL, nullif(entry ->> 'Isin', '')) AS isin, coalesce(entry ->> 'Name', '') AS name,
       asset_class, vendor_type,
       if(exchange_code = 'CC', 'USD', coalesce(entry ->> 'Currency', if(special, 'USD', ''))) AS currency,
       if(special, NULL, nullif(entry ->> 'Country', '')) AS country_domicile,
       is_active, ticker || '.' || exchange_code AS ticker_api
FROM classed
