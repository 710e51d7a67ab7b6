-- uses: pending_downloads statement_values dated_records
WITH records AS (
    SELECT arrival FROM company_documents
    UNION ALL SELECT arrival FROM statement_values
    UNION ALL SELECT arrival FROM dated_records
    UNION ALL SELECT arrival FROM document_records WHERE path = 'ETF_Data.Holdings'
)
SELECT p.arrival, d.asset_id, d.exchange_code,
       if(p.arrival IN (SELECT arrival FROM company_documents), 'ok', 'failed') AS status,
       (SELECT count(*) FROM records r WHERE r.arrival = p.arrival)::INT AS record_count
FROM landed_payload p JOIN pending_downloads d ON d.asset_id = p.source_key AND d.data_type = p.data_type
WHERE p.data_type = 'fundamentals'
  AND NOT EXISTS (SELECT 1 FROM company_documents c WHERE c.asset_id = d.asset_id AND c.arrival < p.arrival)
