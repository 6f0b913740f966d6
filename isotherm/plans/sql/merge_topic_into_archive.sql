WITH archived AS (
    SELECT station_id, measured_at, arg_max(temperature, reading_id) AS previous_temperature
    FROM usable_readings
    GROUP BY ALL
), last_sent AS (
    SELECT station_id, measured_at,
           last(temperature ORDER BY appended_at, partition_id, msg_offset) AS sent
    FROM usable_messages
    GROUP BY ALL
)
SELECT station_id, measured_at, coalesce(sent, previous_temperature) AS temperature,
       previous_temperature,
       CASE WHEN previous_temperature IS NULL THEN 'inserted'
            WHEN sent IS NULL THEN 'kept'
            WHEN sent = previous_temperature THEN 'confirmed'
            ELSE 'updated' END AS action
FROM archived
FULL JOIN last_sent USING (station_id, measured_at)
