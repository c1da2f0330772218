-- What each consumer group has yet to read in each partition of the country topic.
WITH positions AS (
    SELECT group_name, partition_id, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
),
per_group AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM (SELECT DISTINCT partition_id, msg_offset, msg_ts, octet_length(payload) AS bytes FROM country_messages)
),
marked AS (
    SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS is_unread
    FROM per_group LEFT JOIN positions USING (group_name, partition_id)
)
SELECT
    group_name,
    partition_id,
    next_offset,
    count(*) FILTER (WHERE is_unread) AS unread_messages,
    CAST(coalesce(sum(bytes) FILTER (WHERE is_unread), 0) AS BIGINT) AS unread_bytes,
    min(msg_ts) FILTER (WHERE is_unread) AS oldest_unread_ts
FROM marked
GROUP BY group_name, partition_id, next_offset
