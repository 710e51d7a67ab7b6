-- uses: payload_entries
SELECT p.arrival, p.source_key AS asset_id, p.exchange_code, p.data_type,
       CASE WHEN items IS NULL THEN 'failed' WHEN len(items) = 0 AND p.data_type = 'prices' THEN 'no_data'
            ELSE 'ok' END AS status,
       (SELECT count(date) FROM payload_entries e WHERE e.arrival = p.arrival)::INT AS record_count
FROM landed_payload p LEFT JOIN array_payloads a ON a.arrival = p.arrival
WHERE p.data_type IN ('prices', 'splits', 'dividends')
