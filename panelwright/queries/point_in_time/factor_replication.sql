-- uses: equity_months
WITH sorted AS (
    SELECT month, return_usd, mktcap_beg, count(*) OVER (PARTITION BY month) AS n,
           row_number() OVER (PARTITION BY month ORDER BY mktcap_beg, asset_id) AS by_size,
           row_number() OVER (PARTITION BY month ORDER BY value / mktcap_local, asset_id) AS by_value,
           if(2 * by_size <= n, 'S', 'B')
               || CASE WHEN 10 * by_value <= 3 * n THEN 'L' WHEN 10 * by_value > 7 * n THEN 'H' ELSE 'M' END AS cell
    FROM equity_months JOIN fundamentals_asof USING (asset_id, month)
    WHERE period_type = 'quarterly' AND statement_type = 'Balance_Sheet' AND line_item = 'bookEquity' AND value > 0
      AND return_usd IS NOT NULL AND mktcap_beg IS NOT NULL
), cells AS (
    SELECT month, coalesce(cell, 'all') AS portfolio, sum(return_usd * mktcap_beg) / sum(mktcap_beg) AS earned
    FROM sorted GROUP BY month, ROLLUP (cell)
), months AS (SELECT month, map_from_entries(list((portfolio, earned))) AS r FROM cells GROUP BY month),
published AS (
    SELECT date AS month, factor_name, value AS published_return
    FROM factor_return WHERE frequency = 'monthly' AND region = 'Global' AND model = 'FF3'
), own AS (
    SELECT m.month, unnest(['mkt_rf', 'smb', 'hml']) AS factor_name,
           unnest([r['all'] - coalesce(published_return, 0),
                   (r['SL'] + r['SM'] + r['SH'] - r['BL'] - r['BM'] - r['BH']) / 3,
                   (r['SH'] + r['BH'] - r['SL'] - r['BL']) / 2]) AS own_return
    FROM months m LEFT JOIN published p ON p.month = m.month AND p.factor_name = 'rf'
)
SELECT *, if(count(own_return + published_return) OVER series >= 3,
             nullif(corr(own_return, published_return) OVER series, 'NaN'), NULL) AS correlation,
       coalesce(correlation >= 0.95, false) AS passed
FROM own LEFT JOIN published USING (month, factor_name) WINDOW series AS (PARTITION BY factor_name)
