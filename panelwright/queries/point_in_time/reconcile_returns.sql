-- uses: total_return_index
SELECT asset_id, count(return_pit) AS n_pairs,
       if(n_pairs >= 3, nullif(corr(return_pit, return_vendor), 'NaN'), NULL) AS correlation,
       count(*) FILTER (abs(return_pit - return_vendor) > 0.01) AS n_divergent,
       min(date) FILTER (abs(return_pit - return_vendor) > 0.01) AS first_divergent_date,
       coalesce(correlation > 0.999, false) AS passed
FROM total_return_index JOIN priced_bars USING (asset_id, date) GROUP BY asset_id
