WITH thresholds AS (
    SELECT station_id, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold
    FROM daily_summary
    GROUP BY station_id
), warm_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INTEGER AS run
    FROM daily_summary
    JOIN thresholds USING (station_id)
    WHERE high > threshold
)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
       max(high) AS peak_temperature, threshold
FROM warm_days
GROUP BY station_id, run, threshold
HAVING count(*) >= 3
