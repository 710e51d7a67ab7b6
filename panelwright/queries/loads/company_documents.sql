-- The company documents that are JSON objects and no error messages.
SELECT arrival, source_key AS asset_id, body::JSON AS doc,
       arrival = max(arrival) OVER (PARTITION BY source_key) AS is_newest
FROM landed_payload
WHERE data_type = 'fundamentals'
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') END
