-- What each partition of the country topic delivered.
SELECT
    topic,
    partition_id,
    count(*) AS deliveries,
    count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts,
    count(*) - count(payload) AS null_payloads,
    CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS payload_bytes
FROM country_messages
GROUP BY topic, partition_id
