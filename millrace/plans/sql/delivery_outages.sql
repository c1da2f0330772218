WITH attempts AS (
    SELECT DISTINCT sent_at, batch_id, attempt, coalesce(http_status = 200, false) AS answered,
        coalesce(len(entries), 0) AS documents
    FROM bulk_responses
), placed AS (
    SELECT *,
        count(*) FILTER (answered) OVER (ORDER BY sent_at, batch_id, attempt) AS stretch,
        min(sent_at) FILTER (answered) OVER (ORDER BY sent_at DESC, batch_id DESC, attempt DESC) AS next_answer
    FROM attempts
)
SELECT row_number() OVER (ORDER BY stretch) AS outage_no,
    min(sent_at) AS started_at,
    max(sent_at) AS last_down_at,
    min(next_answer) AS recovered_at,
    count(*) AS requests,
    count(DISTINCT batch_id) AS batches,
    count(*) FILTER (attempt >= 3) AS exhausted_requests,
    CAST(sum(documents) FILTER (attempt >= 3) AS BIGINT) AS failed_documents
FROM placed
WHERE NOT answered
GROUP BY stretch
HAVING max(attempt) >= 3
