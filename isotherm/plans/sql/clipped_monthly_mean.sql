WITH RECURSIVE clipping AS (
    SELECT station_id, year_month, count(*) AS readings, 0 AS rounds,
           list(temperature::DOUBLE) AS remaining
    FROM usable_readings
    GROUP BY ALL
    UNION ALL
    SELECT station_id, year_month, readings, rounds + 1,
           list_filter(remaining, lambda t: abs(t - mean) <= 3 * deviation + 1e-6) AS fewer
    FROM (
        SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation
        FROM clipping
    )
    WHERE len(fewer) < len(remaining)
)
SELECT station_id, year_month, readings, len(remaining) AS kept, rounds,
       list_avg(remaining) AS clipped_mean,
       list_max(remaining)::FLOAT - list_min(remaining)::FLOAT AS clipped_range
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY station_id, year_month)
