-- Every numeric line item of every dated statement.
-- uses: document_records
SELECT * FROM (
    SELECT arrival, asset_id, try_cast(regexp_extract(member_key, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date,
           split_part(path, '.', 3) AS period_type, split_part(path, '.', 2) AS statement_type, line_item,
           try_cast(regexp_extract(record ->> 'filing_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS filing_date,
           record ->> 'currency_symbol' AS currency_symbol,
           try_cast(regexp_extract(sent, '^[-+.\deE]+$') AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_keys(record)) AS line_item, unnest(json_extract_string(record, '$.*')) AS sent
          FROM document_records WHERE path LIKE 'Financials.%'))
WHERE line_item NOT IN ('date', 'filing_date', 'currency_symbol') AND report_date IS NOT NULL AND value IS NOT NULL
