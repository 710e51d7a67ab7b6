-- uses: asset_history_stats trading_calendar
WITH sessions AS (SELECT exchange_code, count(*) AS days FROM trading_calendar WHERE is_trading_day GROUP BY ALL),
scores AS (
    SELECT asset_id, (last_date - first_date) / 365.25::DOUBLE AS years, DATE '2025-12-31' - last_date AS idle,
           least(1, CASE WHEN days IS NULL THEN n_obs / (252 * greatest(years, 0.1))
                         WHEN first_date < DATE '2025-12-31' THEN n_obs / days ELSE 0 END) AS completeness,
           if(n_obs = 1, 0, 1 - n_extreme / (n_obs - 1)) AS consistency,
           CASE WHEN idle <= 5 THEN 1 WHEN idle <= 30 THEN 0.8 WHEN idle <= 90 THEN 0.6
                WHEN idle <= 365 THEN 0.3 ELSE 0.1 END::DOUBLE AS timeliness,
           greatest(1 - 10 * n_sentinel / n_obs, 0) AS accuracy,
           CASE WHEN years >= 20 THEN 1 WHEN years >= 10 THEN 0.8 WHEN years >= 5 THEN 0.6
                WHEN years >= 2 THEN 0.4 WHEN years >= 1 THEN 0.2 ELSE 0.1 END::DOUBLE AS depth,
           0.30 * completeness + 0.25 * consistency + 0.15 * timeliness + 0.20 * accuracy + 0.10 * depth AS total,
           format('n_obs={}, extreme={}, sentinel={}', n_obs, n_extreme, n_sentinel) AS detail
    FROM asset_history_stats LEFT JOIN sessions USING (exchange_code)
)
-- Rounding the printed value sends ties upwards, as Spark does.
SELECT asset_id, dimension, round(score::VARCHAR::DECIMAL(38, 30), 4)::DOUBLE AS score, detail
FROM scores UNPIVOT (score FOR dimension IN (completeness, consistency, timeliness, accuracy, depth, total))
