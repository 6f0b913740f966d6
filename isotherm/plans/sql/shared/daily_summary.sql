SELECT station_id, measured_at::DATE AS day,
       avg(temperature::DOUBLE) AS mean, min(temperature) AS low, max(temperature) AS high
FROM plausible_readings
GROUP BY ALL
