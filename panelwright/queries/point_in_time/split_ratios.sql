-- The splits whose ratio is two positive plain decimals.
SELECT asset_id, date, new_shares / old_shares AS ratio
FROM (SELECT *, try_cast(split_part(split_ratio, '/', 1) AS DOUBLE) AS new_shares,
             try_cast(split_part(split_ratio, '/', 2) AS DOUBLE) AS old_shares
      FROM raw_split WHERE regexp_full_match(split_ratio, ' *[\d.]+ */ *[\d.]+ *'))
WHERE new_shares > 0 AND old_shares > 0
