WITH slowest AS (
    FROM consumer_positions
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY next_offset, consumer_id) = 1
)
SELECT slowest.partition_id, next_offset, consumer_id AS slowest_consumer,
       count(msg_offset) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM slowest
LEFT JOIN topic_messages AS log
       ON log.partition_id = slowest.partition_id AND msg_offset < next_offset
GROUP BY ALL
