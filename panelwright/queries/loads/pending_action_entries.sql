-- The dated entries in the first good split or dividend response of each pending instrument.
-- uses: payload_entries pending_downloads
SELECT asset_id, e.data_type, date, entry_no, entry
FROM payload_entries e JOIN pending_downloads p ON p.asset_id = e.source_key AND p.data_type = e.data_type
WHERE arrival IN (SELECT min(arrival) FROM array_payloads GROUP BY data_type, source_key)
  AND date BETWEEN DATE '1970-01-01' AND DATE '2025-12-31'
