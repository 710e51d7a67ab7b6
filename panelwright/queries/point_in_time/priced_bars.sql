-- The cleaned bars without a placeholder close, with the previous such bar and the vendor's return since.
-- uses: clean_prices
SELECT asset_id, date, close, lag(date) OVER life AS previous_date, lag(close) OVER life AS previous_close,
       adjusted_close / lag(adjusted_close) OVER life - 1 AS return_vendor
FROM clean_prices WHERE close < 99000 WINDOW life AS (PARTITION BY asset_id ORDER BY date)
