SELECT arrival, data_type, source_key, fetched_at, vintage_id,
       sha256(coalesce(encode(body), archive)) AS response_sha256,
       octet_length(coalesce(encode(body), archive)) AS n_bytes,
       CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::BIGINT
                WHEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') THEN 1 END
       END AS n_rows
FROM landed_payload
