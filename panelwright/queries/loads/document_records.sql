-- The objects in each repeating section of a company document, in written order.
-- uses: company_documents
WITH paths AS (
    SELECT *, unnest([
        'Financials.Balance_Sheet.quarterly', 'Financials.Balance_Sheet.yearly',
        'Financials.Income_Statement.quarterly', 'Financials.Income_Statement.yearly',
        'Financials.Cash_Flow.quarterly', 'Financials.Cash_Flow.yearly', 'Earnings.History',
        'outstandingShares.quarterly', 'outstandingShares.annual', 'InsiderTransactions', 'ETF_Data.Holdings'
    ]) AS path
    FROM company_documents
), sections AS (
    SELECT arrival, asset_id, is_newest, path, json_extract(doc, '$.' || path) AS section,
           if(path = 'InsiderTransactions' AND json_type(section) = 'ARRAY',
              json_extract(section, '$[*]'), json_extract(section, '$.*')) AS members
    FROM paths
)
SELECT * FROM (
    SELECT arrival, asset_id, is_newest, path, unnest(range(len(members))) AS entry_no,
           unnest(json_keys(section)) AS member_key, unnest(members) AS record
    FROM sections)
WHERE json_type(record) = 'OBJECT'
