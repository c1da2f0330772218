-- Repeats, gaps and late messages in every partition of every topic.
WITH deliveries AS (
    SELECT 'countries' AS index_name, partition_id, msg_offset, msg_ts FROM country_messages
    UNION ALL SELECT 'customers', partition_id, msg_offset, msg_ts FROM customer_messages
    UNION ALL SELECT 'employees', partition_id, msg_offset, msg_ts FROM employee_messages
    UNION ALL SELECT 'flowers', partition_id, msg_offset, msg_ts FROM flower_messages
    UNION ALL SELECT 'inventory', partition_id, msg_offset, msg_ts FROM inventory_messages
    UNION ALL SELECT 'orders', partition_id, msg_offset, msg_ts FROM order_messages
    UNION ALL SELECT 'singers', partition_id, msg_offset, msg_ts FROM singer_messages
),
once AS (
    SELECT index_name, partition_id, msg_offset, count(*) AS copies, epoch_us(min(msg_ts)) AS micros
    FROM deliveries
    GROUP BY index_name, partition_id, msg_offset
),
steps AS (
    SELECT *, msg_offset - max(msg_offset) OVER earlier AS step, max(sent) OVER earlier - sent AS lateness
    FROM (SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS sent FROM once)
    WINDOW earlier AS (
        PARTITION BY index_name, partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    index_name,
    partition_id,
    count(*) AS messages,
    CAST(sum(copies - 1) AS BIGINT) AS repeats,
    count(*) FILTER (WHERE step > 1) AS gaps,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (WHERE lateness > 0) AS late_messages,
    coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) AS max_lateness_ms
FROM steps
GROUP BY index_name, partition_id
