WITH named AS (
    SELECT asset_id, vendor_type, regexp_split_to_array(upper(coalesce(name, '')), '[^\pL\p{Nd}]') AS words,
           ['PREF', 'PREFERRED', 'WARRANT', 'RIGHT', 'UNIT', 'ETF', 'FUND', 'BOND', 'DUPLICATE', 'ADR']
               || [upper(t) FOR t IN coalesce(name_tokens, []) IF t <> ''] AS tokens
    FROM dim_asset LEFT JOIN dim_exchange USING (exchange_code)
)
SELECT asset_id, coalesce(vendor_type = 'Common Stock', false) AS type_ok,
       coalesce(array_to_string(list_sort(list_intersect(words, tokens)), ','), '') AS matched_tokens,
       list_contains(words, 'REIT') AS is_reit, type_ok AND matched_tokens = '' AS is_common_equity
FROM named
