-- Every time at which a message was sent, with the number of its burst.
SELECT appended_at, count_if(starts) OVER (ORDER BY appended_at) AS burst
FROM (
    SELECT appended_at,
           coalesce(appended_at - lag(appended_at) OVER (ORDER BY appended_at)
                    >= INTERVAL 120 SECOND, true) AS starts
    FROM (SELECT DISTINCT appended_at FROM topic_messages)
)
