-- uses: primary_listings
SELECT entity_id, date, listing_id,
       if(date = start_date, close_usd / lag(close_usd) OVER (PARTITION BY entity_id ORDER BY date) - 1, daily_return)
           AS entity_return
FROM listed_bars b JOIN primary_listings p USING (listing_id)
WHERE NOT EXISTS (
    SELECT 1 FROM primary_listings better JOIN listing_intervals span USING (listing_id)
    WHERE better.entity_id = p.entity_id AND better.listing_rank < p.listing_rank
      AND b.date BETWEEN span.start_date AND span.end_date)
