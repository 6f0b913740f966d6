WITH steps AS (
    SELECT partition_id, msg_offset,
           lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS prior
    FROM topic_messages
)
SELECT partition_id, coalesce(prior + 1, saved, 0) AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
       if(prior IS NULL, 'expired', 'hole') AS kind
FROM steps
LEFT JOIN saved_positions USING (partition_id)
WHERE missing > 0
