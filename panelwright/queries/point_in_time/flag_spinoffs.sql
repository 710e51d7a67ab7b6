-- uses: total_return_index
WITH actions AS (
    SELECT *, if(regexp_full_match(split_ratio, ' *(\d+\.?\d*|\.\d+) */ *(\d+\.?\d*|\.\d+) *'),
                 try_cast(split_part(split_ratio, '/', 1) AS DOUBLE)
                     / nullif(try_cast(split_part(split_ratio, '/', 2) AS DOUBLE), 0), NULL) AS ratio
    FROM raw_action_notice QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY notice_id DESC) = 1
), fallen AS (
    SELECT b.asset_id, date, return_pit,
           CASE WHEN lower(kind) IN ('spinoff', 'rights') THEN lower(kind)
                WHEN (kind IS NULL OR lower(kind) IN ('split', 'other')) AND ratio > 1 AND split_factor = 1
                     AND return_vendor < 0 AND abs((1 + return_vendor) * ratio - 1) <= 0.01 THEN 'suspected' END AS sort
    FROM total_return_index b JOIN priced_bars USING (asset_id, date)
    LEFT JOIN actions a ON a.asset_id = b.asset_id AND ex_date > previous_date AND ex_date <= date
        AND lower(status) IS DISTINCT FROM 'cancelled'
)
SELECT asset_id, date, return_pit, count(sort) AS n_actions,
       arg_min(sort, list_position(['spinoff', 'rights', 'suspected'], sort)) AS action_kind,
       n_actions > 0 AS low_confidence
FROM fallen GROUP BY asset_id, date, return_pit
