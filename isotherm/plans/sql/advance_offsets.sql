SELECT partition_id, coalesce(max(saved), 0) AS previous_offset,
       greatest(previous_offset, max(msg_offset) + 1) AS next_offset
FROM topic_messages
FULL JOIN saved_positions USING (partition_id)
GROUP BY partition_id
