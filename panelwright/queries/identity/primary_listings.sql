-- uses: resolve_entities listed_bars
SELECT listing_id, entity_id, coalesce(country_domicile = country_iso2, false) AS is_home, median_dollar_volume,
       (row_number() OVER (
           PARTITION BY entity_id ORDER BY is_home DESC, median_dollar_volume DESC NULLS LAST, listing_id
       ))::INT AS listing_rank,
       listing_rank = 1 AS is_primary
FROM listing_intervals JOIN resolve_entities USING (listing_id) LEFT JOIN dim_exchange USING (exchange_code)
JOIN (SELECT listing_id, median(dollar_volume) AS median_dollar_volume FROM listed_bars GROUP BY ALL) USING (listing_id)
