SELECT consumer_id, positions.partition_id, next_offset, count(msg_offset) AS unread,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS unread_bytes,
       min(appended_at) AS oldest_unread_at
FROM consumer_positions AS positions
LEFT JOIN topic_messages AS log
       ON log.partition_id = positions.partition_id AND msg_offset >= next_offset
GROUP BY ALL
