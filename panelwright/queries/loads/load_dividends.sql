-- uses: pending_action_entries
WITH sent AS (
    SELECT entry_no, asset_id, date,
           try_cast(regexp_extract(entry ->> 'value', '^[-+.\deE]+$') AS DOUBLE) AS value,
           try_cast(regexp_extract(entry ->> 'unadjustedValue', '^[-+.\deE]+$') AS DOUBLE) AS unadjusted_value,
           entry ->> 'currency' AS currency,
           try_cast(regexp_extract(entry ->> 'declarationDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS declaration_date,
           try_cast(regexp_extract(entry ->> 'recordDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS record_date,
           try_cast(regexp_extract(entry ->> 'paymentDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS payment_date,
           entry ->> 'period' AS period
    FROM pending_action_entries WHERE data_type = 'dividends'
)
SELECT * EXCLUDE (entry_no) FROM sent ANTI JOIN raw_dividend USING (asset_id, date, value)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, date, value ORDER BY entry_no) = 1
