WITH feeds AS (
    SELECT *, unnest(['prices', 'splits', 'dividends', 'fundamentals']) AS data_type,
           exchange_code IN (SELECT exchange_code FROM dim_exchange WHERE is_blacklisted) AS blacklisted,
           asset_id IN (SELECT asset_id FROM meta_download_log WHERE data_type = 'prices' AND status = 'ok') AS priced
    FROM dim_asset WHERE exchange_code NOT IN ('FOREX', 'CC')
)
SELECT f.asset_id, f.data_type, f.exchange_code, ticker_api, count(l.asset_id) AS attempts
FROM feeds f LEFT JOIN meta_download_log l ON l.asset_id = f.asset_id AND l.data_type = f.data_type
WHERE CASE f.data_type WHEN 'prices' THEN NOT blacklisted
           WHEN 'fundamentals' THEN asset_class IN ('equity', 'etf')
           ELSE asset_class IN ('equity', 'etf') AND priced AND NOT blacklisted END
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok') = 0
