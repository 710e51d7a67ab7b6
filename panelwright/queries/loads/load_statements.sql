-- uses: statement_values
SELECT * EXCLUDE (arrival)
FROM statement_values ANTI JOIN raw_fundamental USING (asset_id, report_date, period_type, statement_type, line_item)
QUALIFY row_number() OVER (
    PARTITION BY asset_id, report_date, period_type, statement_type, line_item ORDER BY arrival) = 1
