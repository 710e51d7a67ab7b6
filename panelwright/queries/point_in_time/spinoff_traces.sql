-- uses: total_return_index
WITH latest AS (
    SELECT *, if(regexp_full_match(split_ratio, ' *(\d+\.?\d*|\.\d+) */ *(\d+\.?\d*|\.\d+) *'),
                 nullif(try_cast(split_part(split_ratio, '/', 1) AS DOUBLE), 0)
                     / nullif(try_cast(split_part(split_ratio, '/', 2) AS DOUBLE), 0), NULL) AS ratio
    FROM raw_action_notice QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY notice_id DESC) = 1
), irregular AS (
    SELECT ratio FROM (SELECT ratio FROM latest UNION SELECT split_factor FROM total_return_index), range(1, 101) t(d)
    WHERE ratio > 1 AND (d <= 20 OR d = 100) GROUP BY ratio HAVING min(abs(round(d * ratio) / d / ratio - 1)) > 1e-6
), standing AS (
    SELECT DISTINCT asset_id, ex_date, ratio FROM latest
    WHERE lower(status) IS DISTINCT FROM 'cancelled'
      AND (lower(kind) IN ('spinoff', 'rights') OR (lower(kind) IN ('split', 'other') AND ratio IN (FROM irregular)))
), announced AS (
    SELECT b.asset_id, date, true AS is_announced, if(count(ratio) = count(*), product(ratio), NULL) AS ratio
    FROM priced_bars b JOIN standing s ON s.asset_id = b.asset_id AND ex_date > previous_date AND ex_date <= date
    GROUP BY b.asset_id, date
), days AS (
    SELECT *, (1 + return_vendor) / (1 + return_pit) AS implied, split_factor IN (FROM irregular) AS is_irregular
    FROM total_return_index JOIN priced_bars USING (asset_id, date, close) LEFT JOIN announced USING (asset_id, date)
)
SELECT asset_id, date, return_pit, return_vendor,
       CASE WHEN is_announced THEN 'announced'
            WHEN is_irregular THEN 'fractional_split'
            WHEN dividend * split_factor >= 0.1 * previous_close THEN 'large_payout'
            WHEN split_factor = 1 AND dividend = 0 AND return_pit < -abs(return_vendor) AND implied > 1.02
                 AND abs(round(2 * implied) / 2 / implied - 1) > 0.01
                 AND abs(round(3 * implied) / 3 / implied - 1) > 0.002
                 AND abs(round(20 * implied) / 20 / implied - 1) > 0.002 THEN 'hidden_adjustment' END AS reason,
       CASE reason WHEN 'announced' THEN greatest(coalesce(ratio, 1 / (1 + return_pit)), 1)
            WHEN 'fractional_split' THEN split_factor WHEN 'large_payout' THEN (close + dividend) / close
            ELSE implied END AS adjustment_factor,
       1 / adjustment_factor AS confidence
FROM days WHERE reason IS NOT NULL
