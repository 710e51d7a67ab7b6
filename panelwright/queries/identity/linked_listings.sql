-- Every pair of directly linked listings, in both directions.
-- uses: listing_intervals
WITH named AS (SELECT *, regexp_replace(upper(name), '[^\pL\p{Nd}]', '', 'g') AS plain_name FROM listing_intervals)
SELECT a.listing_id, b.listing_id AS partner
FROM named a JOIN named b USING (isin)
WHERE a.listing_id <> b.listing_id
  AND (a.asset_id = b.asset_id OR (a.start_date <= b.end_date + 90 AND b.start_date <= a.end_date + 90))
UNION ALL
SELECT a.listing_id, b.listing_id
FROM named a JOIN named b USING (plain_name, country_domicile, currency)
WHERE a.listing_id <> b.listing_id AND a.isin IS NULL AND b.isin IS NULL AND plain_name <> ''
  AND a.start_date <= b.end_date + 90 AND b.start_date <= a.end_date + 90
