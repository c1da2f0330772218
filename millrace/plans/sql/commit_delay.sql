-- Per hour, how long country messages waited for the first commit of the indexer past them.
WITH commits AS (
    SELECT DISTINCT
        partition_id,
        next_offset,
        epoch_us(min(committed_at) OVER (PARTITION BY partition_id ORDER BY next_offset DESC)) AS covered
    FROM offset_commits
    WHERE group_name = 'indexer'
),
delays AS (
    SELECT
        sent - (sent % 3600000000 + 3600000000) % 3600000000 AS hour_micros,
        ((covered - (covered % 1000 + 1000) % 1000) - (sent - (sent % 1000 + 1000) % 1000)) // 1000 AS delay_ms
    FROM (SELECT DISTINCT partition_id, msg_offset, epoch_us(msg_ts) AS sent FROM country_messages) AS messages
    ASOF LEFT JOIN commits
        ON messages.partition_id = commits.partition_id AND messages.msg_offset < commits.next_offset
)
SELECT
    to_timestamp(hour_micros // 1000000) AS hour_start,
    count(*) AS messages,
    count(*) - count(delay_ms) AS uncovered,
    avg(delay_ms) AS mean_delay_ms,
    max(delay_ms) AS max_delay_ms
FROM delays
GROUP BY hour_micros
