-- The asset class of each vendor type.
SELECT asset_class, unnest(vendor_types) AS vendor_type
FROM (VALUES ('equity', ['Common Stock', 'Preferred Stock']), ('etf', ['ETF']), ('fund', ['Fund', 'FUND']),
             ('bond', ['Bond', 'BOND']), ('index', ['Index', 'INDEX']), ('forex', ['Currency', 'FOREX']),
             ('crypto', ['Crypto', 'CRYPTO']), ('warrant', ['Warrant']), ('right', ['Right']), ('unit', ['Unit']),
             ('structured', ['Structured Product', 'Note'])) AS classes(asset_class, vendor_types)
