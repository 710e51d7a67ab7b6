-- uses: resolve_entities group_companies
SELECT anchor, count(listing_id) AS n_listings, count(DISTINCT entity_id) AS n_entities,
       count(DISTINCT company_id) AS n_companies,
       count(*) = count(listing_id) AND CASE anchor
           WHEN 'ticker_reuse' THEN count(DISTINCT entity_id) >= 2
           WHEN 'share_classes' THEN count(DISTINCT entity_id) = 2 AND count(DISTINCT company_id) = 1
           ELSE count(DISTINCT entity_id) = 1 END AS passed
FROM (VALUES ('ticker_reuse', 'GBAQ:QWMVS:equity'),
             ('ticker_change', 'DEAQ:NLTYI:equity'), ('ticker_change', 'DEAQ:KAACZ:equity'),
             ('share_classes', 'ISAQ:BTTLV:equity'), ('share_classes', 'ISAQ:BTTLV-B:equity'),
             ('cross_listing', 'ILAQ:HPGFP:equity'), ('cross_listing', 'CHAQ:HPGFP:equity')) cases(anchor, asset_id)
LEFT JOIN resolve_entities USING (asset_id) LEFT JOIN group_companies USING (entity_id)
GROUP BY anchor
