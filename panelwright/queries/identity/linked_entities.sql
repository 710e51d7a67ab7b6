-- uses: resolve_entities graded_name_links
WITH RECURSIVE entities AS (
    SELECT entity_id, min(start_date) AS start_date, max(isin) AS isin
    FROM resolve_entities JOIN listing_intervals USING (listing_id) GROUP BY ALL
), links AS (
    SELECT unnest([a.entity_id, b.entity_id]) AS one, unnest([b.entity_id, a.entity_id]) AS other,
           g.match_method = 'manual' AS is_manual
    FROM graded_name_links g
    JOIN resolve_entities a ON a.listing_id = from_listing_id JOIN resolve_entities b ON b.listing_id = to_listing_id
    WHERE g.confidence >= 0.6
), by_name AS (
    SELECT entity_id, entity_id AS reached FROM entities
    UNION
    SELECT entity_id, other FROM by_name JOIN links ON one = reached AND NOT is_manual
), judged AS (
    SELECT b.entity_id, count(DISTINCT isin) > 1 AS is_contested
    FROM by_name b JOIN entities e ON e.entity_id = reached GROUP BY ALL
), accepted AS (
    SELECT entity_id, entity_id AS reached FROM entities
    UNION
    SELECT a.entity_id, other FROM accepted a JOIN links ON one = reached JOIN judged j ON j.entity_id = one
    WHERE is_manual OR NOT is_contested
)
SELECT a.entity_id, first(reached ORDER BY start_date, reached) AS linked_entity_id, count(*) AS n_entities,
       is_contested
FROM accepted a JOIN judged USING (entity_id) JOIN entities e ON e.entity_id = reached GROUP BY ALL
