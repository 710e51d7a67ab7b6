-- uses: dynamic_screens
SELECT exchange_code, count(*) AS n_bars, count(*) FILTER (screen_flags > 0) AS n_flagged,
       count(*) FILTER (screen_flags & 1 > 0) AS n_low_price, count(*) FILTER (screen_flags & 2 > 0) AS n_reversal,
       count(*) FILTER (screen_flags & 4 > 0) AS n_extreme, count(*) FILTER (screen_flags & 8 > 0) AS n_stale,
       count(*) FILTER (screen_flags & 16 > 0) AS n_sentinel
FROM dynamic_screens JOIN dim_asset USING (asset_id) GROUP BY exchange_code
