-- The payloads whose body is a valid JSON array, with its elements.
SELECT * FROM (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
              END AS items
    FROM landed_payload)
WHERE items IS NOT NULL
