SELECT station_id, measured_at::DATE AS day, count(*) AS readings,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       mode(temperature ORDER BY temperature DESC) AS mode_temperature,
       min(temperature) AS min_temperature,
       first(measured_at ORDER BY temperature, measured_at) AS min_at,
       max(temperature) AS max_temperature,
       first(measured_at ORDER BY temperature DESC, measured_at) AS max_at
FROM usable_readings
GROUP BY ALL
