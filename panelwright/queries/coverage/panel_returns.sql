-- The monthly returns of the instruments that the panel covers.
-- uses: monthly_returns
SELECT asset_id, month, return_local FROM monthly_returns
WHERE exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY')
