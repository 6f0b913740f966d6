SELECT partition_id, msg_offset, coalesce(saved, 0) AS start_offset, appended_at, payload
FROM topic_messages
LEFT JOIN saved_positions USING (partition_id)
WHERE msg_offset >= start_offset
