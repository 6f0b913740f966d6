WITH saves AS (
    SELECT partition_id, saved_at, max(next_offset) AS next_offset FROM saved_offsets GROUP BY ALL
), ends AS (
    SELECT partition_id, appended_at,
           1 + max(max(msg_offset)) OVER (PARTITION BY partition_id ORDER BY appended_at)
               AS end_offset
    FROM topic_messages
    GROUP BY partition_id, appended_at
)
SELECT saves.*, end_offset, end_offset - next_offset AS offsets_behind
FROM saves
ASOF LEFT JOIN ends ON saves.partition_id = ends.partition_id AND saved_at >= appended_at
