-- uses: asset_history_stats
WITH days AS (
    SELECT asset_id, exchange_code, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM asset_history_stats
), expected AS (
    SELECT asset_id, close IS NOT NULL AS present, count(close) OVER (PARTITION BY asset_id ORDER BY date) AS run
    FROM days
    ANTI JOIN (SELECT exchange_code, unnest(holidays) AS date FROM dim_exchange) USING (exchange_code, date)
    LEFT JOIN clean_prices USING (asset_id, date)
    WHERE isodow(date) <= 5
), runs AS (
    SELECT asset_id, count(*) AS days, count(*) FILTER (NOT present) AS missed FROM expected GROUP BY asset_id, run
)
SELECT asset_id, exchange_code, first_date, last_date, coalesce(sum(days), 0)::BIGINT AS n_expected,
       coalesce(sum(days - missed), 0)::BIGINT AS n_present, n_present / nullif(n_expected, 0) AS completeness,
       coalesce(max(missed), 0) AS longest_gap, 10 * n_present >= 9 * n_expected AS passed
FROM asset_history_stats LEFT JOIN runs USING (asset_id) GROUP BY asset_id, exchange_code, first_date, last_date
