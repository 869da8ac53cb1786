-- Messages, null keys, distinct keys and the hottest key of each topic partition.
WITH m AS (
    SELECT DISTINCT topic, kafka_partition, msg_offset, msg_key FROM topic_messages
), per_key AS (
    SELECT topic, kafka_partition, msg_key, count(*) AS n FROM m GROUP BY ALL
), ranked AS (
    SELECT topic, kafka_partition, msg_key, n,
           row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY n DESC, msg_key ASC) AS rn
    FROM per_key WHERE msg_key IS NOT NULL
), totals AS (
    SELECT topic, kafka_partition,
           sum(n)::BIGINT AS messages,
           coalesce(sum(n) FILTER (WHERE msg_key IS NULL), 0)::BIGINT AS null_key_messages,
           count(msg_key)::BIGINT AS distinct_keys
    FROM per_key GROUP BY ALL
)
SELECT t.topic, t.kafka_partition, t.messages, t.null_key_messages, t.distinct_keys,
       r.msg_key AS top_key, r.n / t.messages AS top_key_share
FROM totals t LEFT JOIN ranked r ON r.topic = t.topic AND r.kafka_partition = t.kafka_partition AND r.rn = 1
