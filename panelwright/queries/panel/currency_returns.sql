-- uses: monthly_returns monthly_fx_returns
SELECT asset_id, m.month, m.currency, return_local, if(m.currency = 'USD', 0, own.fx_return) AS fx_return,
       if(m.currency = 'USD', return_local, (1 + return_local) * (1 + own.fx_return) - 1) AS return_usd,
       (1 + return_usd) / (1 + euro.fx_return) - 1 AS return_eur
FROM monthly_returns m
LEFT JOIN monthly_fx_returns own
       ON own.month = m.month
      AND own.currency = CASE m.currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE m.currency END
LEFT JOIN monthly_fx_returns euro ON euro.month = m.month AND euro.currency = 'EUR'
