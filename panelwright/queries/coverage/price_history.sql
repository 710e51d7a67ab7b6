SELECT date, open, high, low, close, adjusted_close, volume
FROM raw_price_daily WHERE asset_id = 'US:ZQXA:equity' AND date >= DATE '2020-01-01'
