-- uses: pending_action_entries
SELECT asset_id, date, entry ->> 'split' AS split_ratio
FROM pending_action_entries ANTI JOIN raw_split USING (asset_id, date)
WHERE data_type = 'splits'
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY entry_no) = 1
