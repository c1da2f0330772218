-- Documents per index by the outcome of their batch's highest attempt.
WITH batches AS (
    SELECT
        index_name,
        attempt,
        coalesce(len(entries), 0) AS documents,
        coalesce(http_status = 200, false)
            AND coalesce(len([e FOR e IN entries IF e.error_type IS NOT NULL]), 0) = 0 AS succeeded
    FROM bulk_responses
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) = 1
)
SELECT
    index_name,
    count(*) AS batches,
    CAST(sum(CASE WHEN succeeded THEN documents ELSE 0 END) AS BIGINT) AS bulk_success,
    CAST(sum(CASE WHEN NOT succeeded AND attempt >= 3 THEN documents ELSE 0 END) AS BIGINT) AS bulk_failures,
    CAST(sum(CASE WHEN NOT succeeded AND attempt < 3 THEN documents ELSE 0 END) AS BIGINT) AS pending,
    CAST(sum(attempt - 1) AS BIGINT) AS retries
FROM batches
GROUP BY index_name
