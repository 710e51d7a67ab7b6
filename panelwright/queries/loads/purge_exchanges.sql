WITH held AS (
    SELECT exchange_code,
           (SELECT count(*) FROM raw_price_daily JOIN dim_asset a USING (asset_id)
            WHERE a.exchange_code = e.exchange_code) AS bars,
           (SELECT count(*) FROM meta_download_log l WHERE l.exchange_code = e.exchange_code) AS attempts,
           is_blacklisted
    FROM dim_exchange e
)
SELECT exchange_code, if(is_blacklisted, bars, 0) AS price_rows_deleted,
       if(is_blacklisted AND bars > 0, attempts, 0) AS log_rows_deleted,
       bars - price_rows_deleted AS price_rows_left, attempts - log_rows_deleted AS log_rows_left
FROM held
