SELECT min(appended_at) AS first_at, max(appended_at) AS last_at,
       last_at + INTERVAL 120 SECOND AS idle_at,
       count(*) AS messages, count(DISTINCT partition_id) AS partitions
FROM topic_messages
JOIN message_bursts USING (appended_at)
GROUP BY burst
