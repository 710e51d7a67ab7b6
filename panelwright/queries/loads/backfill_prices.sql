-- uses: unloaded_bars
SELECT * FROM unloaded_bars
WHERE exchange_code NOT IN ('FOREX', 'CC')
  AND exchange_code NOT IN (SELECT exchange_code FROM dim_exchange WHERE is_blacklisted)
