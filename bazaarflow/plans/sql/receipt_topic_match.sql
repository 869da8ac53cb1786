-- Delivery receipts without a landed message, and landed messages without a receipt.
WITH receipts AS (
    SELECT kafka_partition, msg_offset, counter
    FROM send_attempts
    WHERE outcome = 'delivered' AND kafka_partition IS NOT NULL AND msg_offset IS NOT NULL
), landed AS (
    SELECT DISTINCT kafka_partition, msg_offset FROM topic_messages
)
SELECT r.kafka_partition, r.msg_offset, 'receipt_only' AS side, r.counter
FROM receipts r ANTI JOIN landed l USING (kafka_partition, msg_offset)
UNION ALL
SELECT l.kafka_partition, l.msg_offset, 'message_only' AS side, NULL::BIGINT AS counter
FROM landed l ANTI JOIN receipts r USING (kafka_partition, msg_offset)
