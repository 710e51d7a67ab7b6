SELECT year(date)::INT AS year, count(DISTINCT asset_id) FILTER (region = 'North America') AS north_america,
       count(DISTINCT asset_id) FILTER (region = 'Europe') AS europe,
       count(DISTINCT asset_id) FILTER (region = 'Asia-Pacific') AS asia_pacific,
       count(DISTINCT asset_id) - north_america - europe - asia_pacific AS other
FROM raw_price_daily JOIN dim_asset a USING (asset_id) JOIN dim_exchange e ON e.exchange_code = a.exchange_code
WHERE region IS NOT NULL GROUP BY 1
