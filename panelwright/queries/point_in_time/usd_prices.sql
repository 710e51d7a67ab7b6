-- uses: clean_prices clean_fx
WITH quoted AS (
    SELECT asset_id, date, close, volume,
           currency = retired_currency AND date >= retired_on AND retired_per_unit > 0 AS retired,
           if(retired, default_currency, currency) AS in_force,
           CASE in_force WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE in_force END AS rated_as,
           if(retired, retired_per_unit, 1) * if(in_force = rated_as, 1, 100) AS units
    FROM clean_prices JOIN dim_asset USING (asset_id, exchange_code) LEFT JOIN dim_exchange USING (exchange_code)
)
SELECT asset_id, q.date, if(rated_as = 'USD', 1, rate) / units AS usd_rate, close * usd_rate AS close_usd,
       close_usd * volume AS dollar_volume
FROM quoted q ASOF LEFT JOIN (SELECT * FROM clean_fx WHERE quote_currency = 'USD') f
  ON rated_as = base_currency AND q.date >= f.date
