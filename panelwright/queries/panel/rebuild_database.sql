-- uses: monthly_panel quality_scores
SELECT exchange_code,
       (SELECT count(*) FROM trading_calendar t WHERE t.exchange_code = e.exchange_code) AS calendar_days,
       (SELECT count(*) FROM trading_calendar t WHERE t.exchange_code = e.exchange_code AND is_trading_day)
           AS trading_days,
       (SELECT count(*) FROM clean_prices t WHERE t.exchange_code = e.exchange_code) AS clean_rows,
       (SELECT count(*) FROM monthly_panel t WHERE t.exchange_code = e.exchange_code) AS panel_rows,
       (SELECT count(beta_local) FROM monthly_panel t WHERE t.exchange_code = e.exchange_code) AS beta_rows,
       (SELECT count(*) FROM quality_scores JOIN dim_asset t USING (asset_id) WHERE t.exchange_code = e.exchange_code)
           AS score_rows,
       (SELECT avg(return_local) FROM monthly_panel t WHERE t.exchange_code = e.exchange_code) AS mean_return,
       (SELECT avg(beta_local) FROM monthly_panel t WHERE t.exchange_code = e.exchange_code) AS mean_beta
FROM (SELECT DISTINCT exchange_code FROM dim_asset) e
