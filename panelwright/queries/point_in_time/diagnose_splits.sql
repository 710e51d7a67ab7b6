-- uses: total_return_index
WITH days AS (
    SELECT asset_id, date, (1 + return_vendor) / (1 + return_pit) AS gap, gap * split_factor AS implied_ratio,
           split_factor <> 1 AS is_booked, gap > 1.04 OR 1 / gap > 1.04 AS is_jump
    FROM total_return_index JOIN priced_bars USING (asset_id, date) JOIN clean_prices USING (asset_id, date)
    QUALIFY adjusted_close < 99000 AND lag(adjusted_close) OVER (PARTITION BY asset_id ORDER BY date) < 99000
), nearest AS (
    SELECT a.asset_id, a.date, b.date AS partner
    FROM days a JOIN days b ON a.asset_id = b.asset_id AND a.is_booked <> b.is_booked
    WHERE a.is_jump AND b.is_jump AND abs(a.date - b.date) <= 30 AND abs(a.gap * b.gap - 1) <= 0.01
    QUALIFY row_number() OVER (PARTITION BY a.asset_id, a.date ORDER BY abs(a.date - b.date), b.date) = 1
), pairs AS (
    SELECT asset_id, date, partner AS booked_date FROM nearest INTERSECT SELECT asset_id, partner, date FROM nearest
), findings AS (
    SELECT asset_id, date,
           CASE WHEN booked_date IS NOT NULL THEN 'misdated' WHEN NOT is_booked THEN 'missed'
                WHEN is_jump THEN 'unconfirmed' ELSE 'confirmed' END AS diagnosis,
           booked_date, implied_ratio
    FROM days LEFT JOIN pairs USING (asset_id, date) WHERE if(is_booked, booked_date IS NULL, is_jump)
), fractions AS (
    SELECT implied_ratio, min(shares) AS old_shares
    FROM (SELECT DISTINCT implied_ratio FROM findings WHERE implied_ratio BETWEEN 0.0001 AND 10000),
         range(1, 10100) t(shares)
    WHERE ceil(implied_ratio * 0.999 * shares) <= implied_ratio * 1.001 * shares GROUP BY ALL
)
SELECT findings.*, ceil(implied_ratio * 0.999 * old_shares)::BIGINT AS new_shares, old_shares
FROM findings LEFT JOIN fractions USING (implied_ratio)
