-- uses: linked_listings
WITH RECURSIVE reach AS (
    SELECT listing_id, listing_id AS reached FROM listing_intervals
    UNION
    SELECT r.listing_id, partner FROM reach r JOIN linked_listings l ON l.listing_id = reached
)
SELECT l.listing_id, l.asset_id, first(reached ORDER BY o.start_date, reached) AS entity_id, count(*) AS n_listings,
       if(n_listings > 1, if(l.isin IS NULL, 'name_interval', 'isin'), NULL) AS match_method,
       if(n_listings > 1, if(l.isin IS NULL, 0.6, 1.0), NULL)::DOUBLE AS confidence
FROM listing_intervals l JOIN reach r ON r.listing_id = l.listing_id JOIN listing_intervals o ON o.listing_id = reached
GROUP BY l.listing_id, l.asset_id, l.isin
