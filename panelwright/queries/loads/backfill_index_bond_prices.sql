-- uses: unloaded_bars
SELECT * FROM unloaded_bars WHERE exchange_code IN ('INDX', 'GBOND')
