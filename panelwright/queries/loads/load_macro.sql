-- uses: payload_entries
WITH sent AS (
    SELECT arrival, entry_no, split_part(source_key, '/', 1) AS country_iso2,
           source_key[strpos(source_key, '/') + 1:] AS indicator,
           coalesce(nullif(entry ->> 'Date', ''), entry ->> 'date') AS sent_date,
           coalesce(nullif(entry ->> 'Period', ''), entry ->> 'period') AS period,
           coalesce(nullif(entry ->> 'Value', ''), entry ->> 'value') AS sent_value
    FROM payload_entries WHERE data_type = 'macro' AND source_key LIKE '%/%'
)
SELECT country_iso2, indicator, try_cast(regexp_extract(sent_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS date, period,
       try_cast(regexp_extract(sent_value, '^[-+.\deE]+$') AS DOUBLE) AS value
FROM sent
WHERE date IS NOT NULL AND value IS NOT NULL
  AND country_iso2 <> 'XX' AND country_iso2 IN (SELECT country_iso2 FROM dim_exchange)
QUALIFY row_number() OVER (PARTITION BY country_iso2, indicator, date ORDER BY arrival, entry_no) = 1
