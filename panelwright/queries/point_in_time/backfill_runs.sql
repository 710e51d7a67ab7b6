WITH series AS (
    SELECT asset_id, period_type, statement_type, line_item, count(*) AS n_values,
           coalesce(list_position(list(value <> 0 ORDER BY report_date), true) - 1, count(*)) AS n_leading_zeros,
           min(report_date) FILTER (value <> 0) AS first_usable_date
    FROM raw_fundamental WHERE value IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (first_usable_date), n_leading_zeros / n_values AS placeholder_share, first_usable_date FROM series
