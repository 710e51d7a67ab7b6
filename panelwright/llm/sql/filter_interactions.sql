WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body FROM documents
),
split AS (
    SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM texts
),
judged AS (
    SELECT
        doc_id,
        part,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS fails
    FROM split
),
letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT *, coalesce(list_min([n FOR n IN range(1, 6) IF contains(fails, filter_order[n])]), 6) AS removed_at
    FROM judged LEFT JOIN labels USING (doc_id), orders
),
steps AS (
    SELECT
        part,
        filter_order,
        step::INT AS step,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(fails, filter_order[step])) AS redundant,
        count(*) FILTER (fails = filter_order[step]) AS unique_fails,
        count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM fates, range(1, 6) AS numbers(step)
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
