-- uses: monthly_returns payload_entries
WITH spells AS (
    SELECT source_key AS index_id, entry ->> 'asset_id' AS asset_id,
           try_cast(regexp_extract(entry ->> 'start_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
           try_cast(regexp_extract(entry ->> 'end_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date
    FROM payload_entries WHERE data_type = 'index_members'
)
SELECT index_id, month, asset_id, min(start_date) AS member_since
FROM spells JOIN monthly_returns USING (asset_id) WHERE month BETWEEN start_date AND coalesce(end_date, month)
GROUP BY ALL
