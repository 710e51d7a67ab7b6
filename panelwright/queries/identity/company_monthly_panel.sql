-- uses: entity_monthly_panel
WITH companies AS (
    SELECT company_id, month, count(*) AS n_entities, count(mktcap_beg) AS n_valued, sum(mktcap_beg) AS total,
           first(entity_id ORDER BY mktcap_beg DESC NULLS LAST, entity_id) AS lead_entity_id,
           sum(return_usd * mktcap_beg) / sum(mktcap_beg) FILTER (return_usd IS NOT NULL) AS weighted
    FROM entity_monthly_panel GROUP BY ALL
)
SELECT c.company_id, c.month, n_entities, n_valued, lead_entity_id, total AS mktcap_beg, weighted AS return_usd,
       value * e.mktcap_beg / mktcap_local AS book_equity_usd, book_equity_usd / total AS book_to_market
FROM companies c JOIN entity_monthly_panel e ON e.entity_id = lead_entity_id AND e.month = c.month
LEFT JOIN market_caps m ON m.asset_id = e.asset_id AND m.month = c.month
LEFT JOIN fundamentals_asof f
       ON f.asset_id = e.asset_id AND f.month = c.month
      AND period_type = 'quarterly' AND statement_type = 'Balance_Sheet' AND line_item = 'bookEquity'
