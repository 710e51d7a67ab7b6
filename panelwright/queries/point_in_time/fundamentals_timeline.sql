-- uses: statement_observations
WITH shown AS (
    SELECT asset_id, period_type, statement_type, line_item, valid_from, report_date, value, arrival
    FROM (SELECT DISTINCT asset_id, period_type, statement_type, line_item, usable_from AS valid_from
          FROM statement_observations)
    JOIN statement_observations USING (asset_id, period_type, statement_type, line_item)
    WHERE usable_from <= valid_from
    QUALIFY row_number() OVER (PARTITION BY asset_id, period_type, statement_type, line_item, valid_from
                               ORDER BY report_date DESC, fetched_at DESC NULLS LAST, arrival DESC) = 1
), runs AS (
    SELECT *, report_date IS NOT DISTINCT FROM lag(report_date) OVER series AS is_restatement FROM shown
    WINDOW series AS (PARTITION BY asset_id, period_type, statement_type, line_item ORDER BY valid_from)
    QUALIFY NOT is_restatement OR value <> lag(value) OVER series
)
SELECT asset_id, period_type, statement_type, line_item, valid_from,
       lead(valid_from) OVER (PARTITION BY asset_id, period_type, statement_type, line_item ORDER BY valid_from)
           AS valid_to,
       report_date, value, arrival, is_restatement
FROM runs
