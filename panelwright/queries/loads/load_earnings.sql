-- uses: dated_records
SELECT asset_id, date AS report_date,
       try_cast(regexp_extract(record ->> 'epsActual', '^[-+.\deE]+$') AS DOUBLE) AS eps_actual,
       try_cast(regexp_extract(record ->> 'epsEstimate', '^[-+.\deE]+$') AS DOUBLE) AS eps_estimate,
       try_cast(regexp_extract(record ->> 'epsDifference', '^[-+.\deE]+$') AS DOUBLE) AS eps_difference,
       try_cast(regexp_extract(record ->> 'surprisePercent', '^[-+.\deE]+$') AS DOUBLE) AS surprise_pct
FROM dated_records WHERE path = 'Earnings.History'
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY arrival, entry_no) = 1
