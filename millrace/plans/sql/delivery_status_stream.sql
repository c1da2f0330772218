-- The state of every batch once the whole delivery log has been read.
SELECT
    batch_id,
    index_name,
    CAST(coalesce(len(entries), 0) AS INTEGER) AS documents,
    CASE
        WHEN http_status = 200 AND coalesce(len([e FOR e IN entries IF e.error_type IS NOT NULL]), 0) = 0
            THEN 'delivered'
        WHEN attempt >= 3 THEN 'failed'
        ELSE 'pending'
    END AS state,
    attempt AS last_attempt,
    CAST(count(*) OVER batch AS INTEGER) AS attempts_logged,
    min(sent_at) OVER batch AS first_sent_at,
    max(sent_at) OVER batch AS last_sent_at
FROM (SELECT DISTINCT * FROM bulk_responses)
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY attempt = max(attempt) OVER batch
