-- uses: dated_records
SELECT asset_id, date, record ->> 'ownerName' AS owner_name, record ->> 'transactionType' AS transaction_type,
       try_cast(trunc(try_cast(regexp_extract(record ->> 'transactionShares', '^[-+.\deE]+$') AS DOUBLE)) AS BIGINT)
           AS shares,
       try_cast(regexp_extract(record ->> 'transactionValue', '^[-+.\deE]+$') AS DOUBLE) AS value,
       record ->> 'ownerTitle' AS owner_title, record ->> 'securityName' AS security_name
FROM dated_records WHERE path = 'InsiderTransactions' AND is_newest
