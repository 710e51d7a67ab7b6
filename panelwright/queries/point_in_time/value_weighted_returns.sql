-- uses: equity_months
SELECT region, month, count(*) AS n_assets, sum(mktcap_beg) AS total_mktcap,
       sum(return_usd * mktcap_beg) / sum(mktcap_beg) AS vw_return, avg(return_usd) AS ew_return
FROM equity_months WHERE return_usd IS NOT NULL AND mktcap_beg IS NOT NULL GROUP BY ALL
