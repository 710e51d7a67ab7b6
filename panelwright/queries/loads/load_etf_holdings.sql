-- uses: document_records
SELECT asset_id, record ->> 'Code' AS holding_code, record ->> 'Name' AS holding_name,
       record ->> 'ISIN' AS holding_isin,
       try_cast(regexp_extract(record ->> 'Assets_%', '^[-+.\deE]+$') AS DOUBLE) AS weight_pct,
       record ->> 'Sector' AS sector, record ->> 'Country' AS country, record ->> 'Asset_Class' AS asset_class
FROM document_records WHERE path = 'ETF_Data.Holdings' AND is_newest
