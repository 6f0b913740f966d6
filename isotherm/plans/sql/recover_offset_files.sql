WITH history AS (
    SELECT *,
           lag(next_offset) OVER (PARTITION BY consumer_id, partition_id ORDER BY save_id) AS prior,
           max(save_id) OVER (PARTITION BY consumer_id) AS newest
    FROM progress_entries
)
SELECT consumer_id, partition_id, count(*) AS saves, max(next_offset) AS resume_offset,
       arg_max(next_offset, save_id) AS last_offset,
       count(*) FILTER (next_offset < prior) AS rewinds,
       bool_and(save_id <> newest) AS forgotten
FROM history
GROUP BY ALL
