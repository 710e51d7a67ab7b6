-- uses: entity_returns group_companies market_caps delisting_returns
WITH lines AS (SELECT * FROM listing_intervals JOIN resolve_entities USING (listing_id, asset_id)),
days AS (
    SELECT e.entity_id, e.date, e.listing_id, l.asset_id, row_number() OVER life > 1 AS has_growth,
           if(e.listing_id = lag(e.listing_id) OVER life, (1 + return_pit) * usd_rate / lag(usd_rate) OVER life,
              close_usd / lag(close_usd) OVER life) AS growth
    FROM entity_returns e JOIN lines l ON l.listing_id = e.listing_id
    JOIN total_return_index t ON t.asset_id = l.asset_id AND t.date = e.date
    JOIN usd_prices u ON u.asset_id = l.asset_id AND u.date = e.date
    WINDOW life AS (PARTITION BY e.entity_id ORDER BY e.date)
), months AS (
    SELECT entity_id, date_trunc('month', date)::DATE AS month, first(listing_id ORDER BY date) AS listing_id,
           first(asset_id ORDER BY date) AS asset_id, last(listing_id ORDER BY date) AS last_listing,
           count(*) AS n_bars, if(bool_or(has_growth AND growth IS NULL), NULL, product(growth) - 1) AS return_usd
    FROM days GROUP BY ALL
), strangers AS (
    SELECT l.listing_id, max(o.end_date) AS gone
    FROM lines l JOIN lines o ON o.asset_id = l.asset_id AND o.start_date < l.start_date AND o.entity_id <> l.entity_id
    GROUP BY ALL
), endings AS (
    SELECT l.listing_id,
           CASE WHEN n.listing_id IS NULL THEN d.delisting_return
                WHEN n.entity_id <> l.entity_id AND n.start_date - l.end_date > 90
                THEN if(a.venue IN ('NASDAQ', 'OTC'), -0.55, -0.30) END AS final_return
    FROM lines l ASOF LEFT JOIN lines n ON n.asset_id = l.asset_id AND l.start_date < n.start_date
    JOIN dim_asset a ON a.asset_id = l.asset_id LEFT JOIN delisting_returns d ON d.asset_id = l.asset_id
)
SELECT m.entity_id, m.month, company_id, m.listing_id, m.asset_id, n_bars, return_usd,
       if(gone IS NULL OR (price_date > gone AND report_date > gone), c.mktcap_beg, NULL) AS mktcap_beg,
       if(m.month = max(m.month) OVER (PARTITION BY m.entity_id), final_return, NULL) AS delisting_return
FROM months m JOIN group_companies g ON g.entity_id = m.entity_id
JOIN endings e ON e.listing_id = last_listing LEFT JOIN strangers s ON s.listing_id = m.listing_id
LEFT JOIN market_caps c ON c.asset_id = m.asset_id AND c.month = m.month
LEFT JOIN fundamentals_asof f
       ON f.asset_id = m.asset_id AND f.month = m.month
      AND period_type = 'quarterly' AND statement_type = 'Balance_Sheet' AND line_item = 'sharesOutstanding'
