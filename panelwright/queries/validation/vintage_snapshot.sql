-- uses: array_payloads company_documents
WITH good AS (
    SELECT * FROM landed_payload
    WHERE arrival IN (SELECT arrival FROM array_payloads WHERE data_type IN ('prices', 'splits', 'dividends')
                      UNION ALL SELECT arrival FROM company_documents)
), latest AS (
    SELECT as_of_vintage, data_type, source_key, arrival, vintage_id, sha256(body) AS response_sha256
    FROM good JOIN (SELECT DISTINCT vintage_id AS as_of_vintage FROM landed_payload) ON vintage_id <= as_of_vintage
    QUALIFY arrival = max(arrival) OVER (PARTITION BY as_of_vintage, data_type, source_key)
)
SELECT *, coalesce(response_sha256 <> lag(response_sha256) OVER feed, false) AS is_revised
FROM latest WINDOW feed AS (PARTITION BY data_type, source_key ORDER BY as_of_vintage)
