-- uses: group_companies
WITH lines AS (SELECT * FROM listing_intervals JOIN resolve_entities USING (listing_id, asset_id))
SELECT 'listings' AS metric, count(*) AS n FROM lines
UNION ALL SELECT 'entities', count(DISTINCT entity_id) FROM lines
UNION ALL SELECT 'companies', count(DISTINCT company_id) FROM group_companies
UNION ALL SELECT 'multi_listing_entities', count(DISTINCT entity_id) FROM lines WHERE n_listings > 1
UNION ALL SELECT 'reuse_splits', count(*)
          FROM (SELECT 1 FROM lines GROUP BY asset_id HAVING count(DISTINCT entity_id) > 1)
UNION ALL SELECT 'name_linked_listings', count(*) FROM lines WHERE match_method = 'name_interval'
UNION ALL SELECT 'isin_spanning_entities', count(*)
          FROM (SELECT 1 FROM lines GROUP BY entity_id HAVING count(DISTINCT isin) > 1)
UNION ALL SELECT 'ticker_conflicts', count(DISTINCT (exchange_code, ticker))
          FROM lines a JOIN lines b USING (exchange_code, ticker)
          WHERE a.entity_id <> b.entity_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
