-- uses: signal_replication delisting_bias total_return_index
WITH checks AS (
    SELECT 'signals' AS gate, region || '/' || signal AS subject, correlation AS observed FROM signal_replication
    UNION ALL SELECT 'delisting_bias', 'decile_1', (SELECT gap FROM delisting_bias WHERE decile = 1)
    UNION ALL SELECT 'split_anchors', b.asset_id || '@' || b.date, return_pit - return_vendor
    FROM priced_bars b JOIN total_return_index t ON t.asset_id = b.asset_id AND t.date = b.date
    WHERE EXISTS (
        SELECT 1 FROM split_ratios s WHERE s.asset_id = b.asset_id AND s.date > previous_date AND s.date <= b.date)
    UNION ALL SELECT 'survivorship', exchange_code || '/' || year(date),
                     count(DISTINCT asset_id) FILTER (is_active IS NOT TRUE)
    FROM clean_prices JOIN dim_asset USING (asset_id, exchange_code) WHERE asset_class = 'equity' GROUP BY 2
)
SELECT *, coalesce(CASE gate WHEN 'signals' THEN observed >= 0.95 WHEN 'delisting_bias' THEN observed < -1e-9
                        WHEN 'split_anchors' THEN abs(observed) <= 0.01 ELSE observed > 0 END, false) AS passed
FROM checks
