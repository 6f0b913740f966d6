WITH status AS (
    SELECT partition_id, coalesce(max(saved), 0) AS saved_offset,
           max(msg_offset) + 1 AS end_offset,
           count(*) FILTER (msg_offset >= coalesce(saved, 0)) AS unread,
           coalesce(end_offset > saved_offset, false) AS has_new
    FROM topic_messages
    FULL JOIN saved_positions USING (partition_id)
    GROUP BY partition_id
)
SELECT *, bool_or(has_new) OVER () AS any_new,
       bool_or(end_offset IS NOT NULL AND NOT has_new) OVER () AS any_unchanged
FROM status
