SELECT consumer_id, partition_id, arg_max(next_offset, save_id) AS next_offset
FROM progress_entries
GROUP BY ALL
