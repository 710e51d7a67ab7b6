SELECT e.exchange_code, (row_number() OVER (ORDER BY count(*) DESC, e.exchange_code))::INT AS place, exchange_name,
       region, count(DISTINCT asset_id) AS n_assets, count(*) AS n_observations, min(date) AS first_date,
       max(date) AS last_date
FROM raw_price_daily JOIN dim_asset a USING (asset_id) JOIN dim_exchange e ON e.exchange_code = a.exchange_code
GROUP BY e.exchange_code, exchange_name, region QUALIFY place <= 20
