WITH unread AS (
    SELECT station_id, year(measured_at)::INTEGER AS year,
           strftime(measured_at, '%Y-%m') AS year_month,
           CASE WHEN temperature = 0 THEN 0 WHEN isfinite(temperature) THEN temperature END::FLOAT
               AS temperature
    FROM decoded_messages
    LEFT JOIN saved_positions USING (partition_id)
    WHERE msg_offset >= coalesce(saved, 0)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, year_month, temperature) AS frequency
    FROM unread
)
SELECT station_id, year, year_month,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       CASE WHEN station_id IS NOT NULL AND year IS NOT NULL
            THEN first(temperature ORDER BY frequency DESC, temperature DESC NULLS LAST)
       END AS mode_temperature
FROM counted
GROUP BY station_id, year, year_month
