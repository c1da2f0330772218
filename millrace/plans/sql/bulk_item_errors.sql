-- Every refused item of every logged attempt.
WITH attempts AS (
    SELECT *, attempt = max(attempt) OVER (PARTITION BY batch_id) AS is_last_attempt
    FROM (SELECT DISTINCT * FROM bulk_responses)
),
items AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM attempts
)
SELECT
    batch_id,
    attempt,
    CAST(entry_no AS INTEGER) AS entry_no,
    index_name,
    sent_at,
    entry.doc_id AS doc_id,
    entry.status AS status,
    entry.error_type AS error_type,
    entry.reason AS reason,
    is_last_attempt
FROM items
WHERE entry.error_type IS NOT NULL
