WITH lengths AS (
    SELECT 'years' AS measure, year(max(date)) - year(min(date)) AS x FROM raw_price_daily GROUP BY asset_id
    UNION ALL SELECT 'bars', count(*) FROM raw_price_daily GROUP BY asset_id
), edges AS (
    SELECT measure, bins, min(x) AS low, max(x) - min(x) AS spread, median(x) AS median_value,
           unnest(range(bins))::INT AS bin
    FROM (VALUES ('years', 40), ('bars', 50)) AS measures(measure, bins) LEFT JOIN lengths USING (measure)
    GROUP BY measure, bins
)
SELECT measure, bin, low + bin * spread / bins AS lower_edge, low + (bin + 1) * spread / bins AS upper_edge,
       (SELECT count(*) FROM lengths l
        WHERE l.measure = e.measure AND bin = if(spread = 0, 0, least((x - low) * e.bins // spread, e.bins - 1)))
           AS n_assets,
       median_value
FROM edges e
