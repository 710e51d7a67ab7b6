-- uses: compound_monthly_returns fundamentals_asof
WITH counted AS (
    SELECT m.asset_id, m.month, prior.end_date AS price_date,
           if(prior.end_date IS NOT NULL AND value > 0, value, NULL) * coalesce((
               SELECT product(ratio) FROM split_ratios s
               WHERE s.asset_id = m.asset_id AND s.date > report_date AND s.date <= prior.end_date), 1) AS shares
    FROM compound_monthly_returns m
    LEFT JOIN compound_monthly_returns prior ON prior.asset_id = m.asset_id AND prior.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN fundamentals_asof f
           ON f.asset_id = m.asset_id AND f.month = m.month
          AND period_type = 'quarterly' AND statement_type = 'Balance_Sheet' AND line_item = 'sharesOutstanding'
)
SELECT c.*, shares * close / if(currency IN ('GBX', 'ILA'), 100, 1) AS mktcap_local, shares * close_usd AS mktcap_beg
FROM counted c JOIN dim_asset a ON a.asset_id = c.asset_id
LEFT JOIN clean_prices p ON p.asset_id = c.asset_id AND p.date = price_date
LEFT JOIN usd_prices u ON u.asset_id = c.asset_id AND u.date = price_date
