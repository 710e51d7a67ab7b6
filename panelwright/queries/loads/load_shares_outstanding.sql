-- uses: dated_records
SELECT asset_id, date,
       try_cast(regexp_extract(record ->> 'sharesMln', '^[-+.\deE]+$') AS DOUBLE) AS shares_mln,
       try_cast(trunc(try_cast(regexp_extract(record ->> 'shares', '^[-+.\deE]+$') AS DOUBLE)) AS BIGINT)
           AS shares_raw
FROM dated_records WHERE path LIKE 'outstandingShares.%'
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival, path LIKE '%annual', entry_no) = 1
