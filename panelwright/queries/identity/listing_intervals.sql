-- uses: clean_prices
WITH described AS (
    SELECT b.asset_id, a.exchange_code, ticker, date,
           nullif(if(valid_from IS NULL, a.isin, h.isin), '') AS isin,
           nullif(if(valid_from IS NULL, a.name, h.name), '') AS name,
           nullif(if(valid_from IS NULL, a.country_domicile, h.country_domicile), '') AS country_domicile,
           nullif(if(valid_from IS NULL, a.currency, h.currency), '') AS currency
    FROM clean_prices b JOIN dim_asset a ON a.asset_id = b.asset_id
    ASOF LEFT JOIN symbol_history h ON h.asset_id = b.asset_id AND date >= valid_from
), marked AS (
    SELECT *, lag(date) OVER life IS NULL OR date - lag(date) OVER life > 90
              OR (isin IS DISTINCT FROM lag(isin) OVER life)
              OR (currency IS DISTINCT FROM lag(currency) OVER life) AS starts
    FROM described WINDOW life AS (PARTITION BY asset_id ORDER BY date)
), numbered AS (
    SELECT *, max(if(starts, date, NULL)) OVER (PARTITION BY asset_id ORDER BY date) AS start_date FROM marked
)
SELECT asset_id || '@' || start_date AS listing_id, asset_id, exchange_code, ticker, start_date,
       max(date) OVER listing AS end_date, count(*) OVER listing AS n_bars, isin, name, country_domicile, currency
FROM numbered WINDOW listing AS (PARTITION BY asset_id, start_date) QUALIFY starts
