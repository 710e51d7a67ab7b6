-- uses: priced_bars split_ratios
WITH splits AS (
    SELECT b.asset_id, b.date, product(ratio) AS ratio
    FROM priced_bars b JOIN split_ratios s ON s.asset_id = b.asset_id AND s.date > previous_date AND s.date <= b.date
    GROUP BY ALL
), dividends AS (
    SELECT b.asset_id, b.date, sum(coalesce(unadjusted_value, value)) AS amount
    FROM priced_bars b JOIN raw_dividend d ON d.asset_id = b.asset_id AND d.date > previous_date AND d.date <= b.date
    WHERE coalesce(unadjusted_value, value) > 0 AND coalesce(unadjusted_value, value) < 99000
    GROUP BY ALL
)
SELECT asset_id, date, close, coalesce(ratio, 1) AS split_factor, coalesce(amount, 0) AS dividend,
       (close + dividend) * split_factor / previous_close - 1 AS return_pit,
       product(coalesce(1 + return_pit, 1)) OVER (PARTITION BY asset_id ORDER BY date) AS tri
FROM priced_bars LEFT JOIN splits USING (asset_id, date) LEFT JOIN dividends USING (asset_id, date)
