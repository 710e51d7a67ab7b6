-- uses: resolve_entities
WITH RECURSIVE named AS (
    SELECT entity_id, asset_id, left(isin, 8) AS issuer_code, country_domicile,
           nullif(trim(split_part(regexp_replace(' ' || upper(name) || ' ', '[^\pL\p{Nd}]+', ' ', 'g'), ' CLASS ', 1)),
                  '') AS issuer
    FROM listing_intervals JOIN resolve_entities USING (listing_id, asset_id)
), links AS (
    SELECT a.entity_id, b.entity_id AS partner FROM named a JOIN named b USING (issuer_code)
    UNION
    SELECT a.entity_id, b.entity_id FROM named a JOIN named b USING (issuer)
    WHERE a.country_domicile = b.country_domicile OR a.asset_id = b.asset_id
), reach AS (
    SELECT entity_id, entity_id AS reached FROM resolve_entities
    UNION
    SELECT r.entity_id, partner FROM reach r JOIN links l ON l.entity_id = reached
)
SELECT entity_id, first(reached ORDER BY start_date, reached) AS company_id, count(DISTINCT reached) AS n_entities
FROM reach JOIN listing_intervals ON listing_id = reached GROUP BY entity_id
