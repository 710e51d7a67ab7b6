-- uses: clean_prices
WITH steps AS (
    SELECT asset_id, date, close, adjusted_close, daily_return, price_floor, lag(close) OVER life AS previous_close,
           greatest(daily_return, lag(daily_return) OVER life) >= 3
               AND (1 + lag(daily_return) OVER life) * (1 + daily_return) - 1 < 0.5 AS closes_reversal,
           row_number() OVER life - row_number() OVER (PARTITION BY asset_id, close ORDER BY date) AS run
    FROM clean_prices LEFT JOIN dim_exchange USING (exchange_code)
    WINDOW life AS (PARTITION BY asset_id ORDER BY date)
)
SELECT asset_id, date, daily_return,
       if(previous_close < price_floor, 1, 0)
           + if(closes_reversal OR lead(closes_reversal) OVER (PARTITION BY asset_id ORDER BY date), 2, 0)
           + if(abs(daily_return) > 2, 4, 0)
           + if(count(*) OVER (PARTITION BY asset_id, close, run) >= 5, 8, 0)
           + if(close >= 99000 OR adjusted_close >= 99000, 16, 0) AS screen_flags,
       if(screen_flags & 2 = 2, NULL, daily_return) AS screened_return
FROM steps
