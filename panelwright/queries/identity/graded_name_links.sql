-- uses: listing_intervals
WITH words AS (
    SELECT DISTINCT listing_id, unnest(regexp_extract_all(upper(name), '[\p{L}\p{Nd}]+')) AS word FROM listing_intervals
), weights AS (
    SELECT *, ln(1 + (SELECT count(*) FROM listing_intervals) / count(*) OVER (PARTITION BY word)) AS weight FROM words
), successions AS (
    SELECT a.listing_id AS from_listing_id, b.listing_id AS to_listing_id, (b.start_date - a.end_date)::INT AS gap_days,
           if(a.isin = b.isin, 'isin', 'name_interval') AS match_method
    FROM listing_intervals a JOIN listing_intervals b USING (country_domicile, currency)
    WHERE gap_days BETWEEN 1 AND 90 AND coalesce(a.isin = b.isin, true)
), either AS (
    SELECT from_listing_id, to_listing_id, gap_days, match_method, word, weight, count(*) = 2 AS is_shared
    FROM (SELECT *, unnest([from_listing_id, to_listing_id]) AS listing_id FROM successions)
    JOIN weights USING (listing_id) GROUP BY ALL
), manual AS (
    SELECT arg_min(listing_id, start_date) FILTER (asset_id = 'ILAQ:HPGFP:equity') AS from_listing_id,
           arg_min(listing_id, start_date) FILTER (asset_id = 'CHAQ:HPGFP:equity') AS to_listing_id
    FROM listing_intervals HAVING from_listing_id IS NOT NULL AND to_listing_id IS NOT NULL
)
SELECT from_listing_id, to_listing_id, sum(weight) FILTER (is_shared) / sum(weight) AS similarity, gap_days,
       match_method, if(match_method = 'isin', 1, 0.95 * similarity * (1 - gap_days / 180)) AS confidence
FROM either ANTI JOIN manual USING (from_listing_id, to_listing_id)
GROUP BY from_listing_id, to_listing_id, gap_days, match_method HAVING similarity > 0.499999999
UNION ALL
SELECT *, NULL, NULL, 'manual', 1 FROM manual
