-- The earnings, share counts and insider trades that have a real date.
-- uses: document_records
SELECT *, try_cast(regexp_extract(sent, '^\d{4}-\d\d-\d\d$') AS DATE) AS date
FROM (
    SELECT *, CASE split_part(path, '.', 1)
        WHEN 'Earnings' THEN coalesce(nullif(record ->> 'reportDate', ''), member_key)
        WHEN 'outstandingShares' THEN coalesce(nullif(record ->> 'dateFormatted', ''), member_key)
        WHEN 'InsiderTransactions' THEN
            if((record ->> 'date') NOT IN ('', 'None', '0000-00-00'), record ->> 'date', record ->> 'transactionDate')
        END AS sent
    FROM document_records)
WHERE date IS NOT NULL
