-- uses: monthly_returns fundamentals_timeline
SELECT asset_id, month, period_type, statement_type, line_item, report_date, valid_from AS known_since, value,
       is_restatement
FROM monthly_returns JOIN fundamentals_timeline USING (asset_id)
WHERE month >= valid_from AND (valid_to IS NULL OR month < valid_to)
