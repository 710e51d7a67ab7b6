-- uses: total_return_index usd_prices
WITH months AS (
    SELECT asset_id, date_trunc('month', date)::DATE AS month, min(date) AS first_date, max(date) AS end_date,
           product(1 + return_pit ORDER BY date) - 1 AS return_pit
    FROM total_return_index GROUP BY ALL
), spans AS (
    SELECT *, coalesce(lag(end_date) OVER (PARTITION BY asset_id ORDER BY month), first_date) AS start_date FROM months
), euro AS (SELECT date, rate FROM clean_fx WHERE base_currency = 'EUR' AND quote_currency = 'USD')
SELECT m.asset_id, month, start_date, end_date, return_pit,
       (1 + return_pit) * closing.usd_rate / opening.usd_rate - 1 AS return_usd,
       (1 + return_usd) * euro_start.rate / euro_end.rate - 1 AS return_eur
FROM spans m
JOIN usd_prices opening ON opening.asset_id = m.asset_id AND opening.date = start_date
JOIN usd_prices closing ON closing.asset_id = m.asset_id AND closing.date = end_date
ASOF LEFT JOIN euro euro_start ON start_date >= euro_start.date
ASOF LEFT JOIN euro euro_end ON end_date >= euro_end.date
