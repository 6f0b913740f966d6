WITH limits AS (
    SELECT station_id, month(measured_at) AS month,
           min(temperature) AS low, max(temperature) AS high
    FROM plausible_readings
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT partition_id, msg_offset, station_id, measured_at, temperature,
       if(temperature > high, 'high', 'low') AS kind,
       if(temperature > high, high, low) AS archive_record
FROM (SELECT *, month(measured_at) AS month FROM usable_messages)
JOIN limits USING (station_id, month)
WHERE temperature NOT BETWEEN low AND high
