SELECT station_id, year, year_month,
       count(DISTINCT strftime(arrived_at, '%Y-%m')) AS batches, count(*) AS readings,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       mode(temperature ORDER BY temperature DESC) AS mode_temperature
FROM usable_readings
GROUP BY ALL
