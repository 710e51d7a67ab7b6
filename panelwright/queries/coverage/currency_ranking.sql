SELECT currency, (row_number() OVER (ORDER BY count(*) DESC, currency))::INT AS place, count(*) AS n_assets
FROM dim_asset WHERE currency IS NOT NULL GROUP BY currency QUALIFY place <= 15
