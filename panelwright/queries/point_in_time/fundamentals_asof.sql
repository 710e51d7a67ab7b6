-- uses: monthly_returns
WITH public AS (
    SELECT *, greatest((report_date + to_months(if(period_type = 'quarterly', 3, 6)))::DATE, filing_date)
                  AS available_date
    FROM raw_fundamental WHERE value IS NOT NULL AND period_type IN ('quarterly', 'yearly')
)
SELECT asset_id, month, period_type, statement_type, line_item, report_date, available_date, value
FROM monthly_returns JOIN public USING (asset_id) WHERE available_date <= month
QUALIFY row_number() OVER (
    PARTITION BY asset_id, month, period_type, statement_type, line_item ORDER BY report_date DESC) = 1
