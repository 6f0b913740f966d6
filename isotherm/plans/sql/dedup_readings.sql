SELECT station_id, measured_at, max(reading_id) AS reading_id,
       arg_max(temperature, reading_id) AS temperature,
       count(*) AS deliveries, count(DISTINCT temperature) > 1 AS conflicting
FROM usable_readings
GROUP BY ALL
