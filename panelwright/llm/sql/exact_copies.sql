WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS wording, count(*) AS repeats
    FROM documents
    GROUP BY doc_id, text
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    (sum(repeats) OVER copies)::BIGINT AS group_size,
    doc_id = min(doc_id) OVER copies AS kept,
    sha256(wording) AS text_sha256,
    repeats
FROM normalised
WINDOW copies AS (PARTITION BY wording)
