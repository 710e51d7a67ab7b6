-- Every stored and every landed statement value, with the first day on which it could be used.
-- uses: statement_values
SELECT *, greatest((report_date + to_months(if(period_type = 'quarterly', 3, 6)))::DATE, filing_date, fetched_at::DATE)
              AS usable_from
FROM (SELECT * FROM raw_fundamental WHERE isfinite(value) AND period_type IN ('quarterly', 'yearly')
      UNION ALL BY NAME
      SELECT v.*, fetched_at FROM statement_values v JOIN landed_payload USING (arrival))
