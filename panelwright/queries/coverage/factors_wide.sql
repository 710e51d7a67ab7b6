SELECT date, max(value) FILTER (factor_name = 'mkt_rf') AS mkt_rf, max(value) FILTER (factor_name = 'smb') AS smb,
       max(value) FILTER (factor_name = 'hml') AS hml, max(value) FILTER (factor_name = 'rf') AS rf
FROM factor_return WHERE model = 'FF3' AND region = 'US' AND frequency = 'daily' AND date >= DATE '2020-01-01'
GROUP BY date
