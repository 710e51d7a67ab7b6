-- uses: clean_prices
SELECT asset_id, date_trunc('month', date)::DATE AS month, count(*) AS n_bars,
       count(*) FILTER (volume = 0) / nullif(count(volume), 0) AS zero_volume_share,
       count(daily_return) FILTER (volume > 0) AS n_traded,
       avg(abs(daily_return) / nullif(close * volume, 0)) FILTER (volume > 0) AS illiquidity
FROM clean_prices GROUP BY ALL
