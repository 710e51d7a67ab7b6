-- uses: classify_symbols
WITH inserted AS (
    SELECT *, false AS is_new FROM dim_asset
    UNION ALL BY NAME
    SELECT *, true AS is_new, DATE '2025-12-31' AS first_seen, DATE '2025-12-31' AS last_seen
    FROM classify_symbols WHERE asset_id NOT IN (SELECT asset_id FROM dim_asset)
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY arrival, entry_no) = 1
), updates AS (
    SELECT asset_id, last(is_active ORDER BY arrival, entry_no) AS is_active,
           last(name ORDER BY arrival, entry_no) AS name,
           last(isin ORDER BY arrival, entry_no) FILTER (isin IS NOT NULL) AS isin
    FROM classify_symbols WHERE exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'GBOND') GROUP BY asset_id
)
SELECT i.asset_id, ticker, exchange_code, coalesce(u.isin, i.isin) AS isin, coalesce(u.name, i.name) AS name,
       asset_class, vendor_type, currency, country_domicile, coalesce(u.is_active, i.is_active) AS is_active,
       ticker_api, first_seen, if(u.asset_id IS NULL, last_seen, DATE '2025-12-31') AS last_seen,
       CASE WHEN is_new THEN 'new' WHEN u.asset_id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM inserted i LEFT JOIN updates u ON i.asset_id = u.asset_id
