-- uses: legacy_lines clean_prices
WITH outside AS (
    SELECT asset_id, date, first(adjusted_close ORDER BY arrival, line_no) AS price
    FROM legacy_lines WHERE data_type = 'legacy_prices' AND adjusted_close > 0 GROUP BY ALL
), pairs AS (
    SELECT asset_id, abs(price / lag(price) OVER life - adjusted_close / lag(adjusted_close) OVER life) AS difference
    FROM outside JOIN clean_prices USING (asset_id, date) WINDOW life AS (PARTITION BY asset_id ORDER BY date)
)
SELECT asset_id, count(difference) AS n_pairs, max(difference) AS max_difference,
       count(*) FILTER (difference > 0.001) AS n_mismatches, n_mismatches = 0 AS passed
FROM pairs GROUP BY asset_id HAVING n_pairs > 0
