-- uses: quality_scores
SELECT dimension, count(*) AS n_assets, avg(score) AS mean_score, median(score) AS median_score,
       min(score) AS min_score, max(score) AS max_score, quantile_cont(score, 0.1) AS p10_score
FROM quality_scores GROUP BY dimension
