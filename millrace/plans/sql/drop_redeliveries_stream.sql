-- Each order message once.
SELECT DISTINCT partition_id, msg_offset, topic, msg_ts, msg_key, CAST(octet_length(payload) AS INTEGER) AS payload_bytes
FROM order_messages
