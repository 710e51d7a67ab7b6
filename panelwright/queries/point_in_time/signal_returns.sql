-- uses: equity_months
WITH accounts AS (
    SELECT asset_id, month,
           max(value) FILTER (statement_type = 'Balance_Sheet' AND line_item = 'bookEquity' AND value > 0) AS book,
           max(value) FILTER (statement_type = 'Balance_Sheet' AND line_item = 'totalAssets' AND value > 0) AS assets,
           max(value) FILTER (statement_type = 'Income_Statement' AND line_item = 'netIncome') AS income
    FROM fundamentals_asof WHERE period_type = 'quarterly' GROUP BY ALL
), months AS (SELECT * FROM equity_months LEFT JOIN accounts USING (asset_id, month)),
past AS (
    SELECT m.asset_id, m.month, round(ln(product(1 + p.return_pit)), 10) AS growth
    FROM months m JOIN months p ON p.asset_id = m.asset_id AND date_diff('month', p.month, m.month) BETWEEN 2 AND 12
    GROUP BY ALL HAVING count(p.return_pit) = 11
), scored AS (
    SELECT m.* REPLACE (r.region AS region),
           unnest(['size', 'value', 'momentum', 'profitability', 'investment']) AS signal,
           unnest([-m.mktcap_beg, m.book / m.mktcap_local, growth, m.income / m.book, -m.assets / y.assets]) AS score
    FROM months m
    JOIN (SELECT asset_id, region FROM months UNION SELECT asset_id, 'Global' FROM months) r ON r.asset_id = m.asset_id
    LEFT JOIN past p ON p.asset_id = m.asset_id AND p.month = m.month
    LEFT JOIN months y ON y.asset_id = m.asset_id AND y.month = m.month - INTERVAL 1 YEAR
    WHERE m.return_usd IS NOT NULL AND m.mktcap_beg IS NOT NULL
), sorted AS (
    SELECT *, count(*) OVER (PARTITION BY signal, region, month) AS n,
           10 * row_number() OVER (PARTITION BY signal, region, month ORDER BY score, asset_id) AS place,
           if(place > 7 * n, mktcap_beg, NULL) AS long, if(place <= 3 * n, mktcap_beg, NULL) AS short
    FROM scored WHERE score IS NOT NULL
)
SELECT signal, region, month, count(*) AS n_assets,
       sum(long * return_usd) / sum(long) - sum(short * return_usd) / sum(short) AS own_return
FROM sorted GROUP BY ALL HAVING own_return IS NOT NULL
