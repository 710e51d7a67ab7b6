-- uses: market_days
SELECT asset_id, date, r3_stock, (count(r3_stock) OVER five_years)::INT AS n_3day,
       if(count(r3_stock + r3_mkt) OVER five_years >= 750,
          nullif(corr(r3_stock, r3_mkt) OVER five_years, 'NaN'), NULL) AS rho_im
FROM (SELECT *, if(count(daily_return) OVER three = 3, sum(ln(1 + daily_return)) OVER three, NULL) AS r3_stock
      FROM market_days WINDOW three AS (PARTITION BY asset_id ORDER BY date ROWS 2 PRECEDING))
WINDOW five_years AS (PARTITION BY asset_id ORDER BY date ROWS 1259 PRECEDING)
