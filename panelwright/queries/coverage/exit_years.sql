SELECT last_year, count(*) AS n_assets
FROM (SELECT year(max(date))::INT AS last_year FROM raw_price_daily GROUP BY asset_id) GROUP BY last_year
