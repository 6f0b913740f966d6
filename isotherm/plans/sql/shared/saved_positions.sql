SELECT partition_id, max(next_offset) AS saved FROM saved_offsets GROUP BY ALL
