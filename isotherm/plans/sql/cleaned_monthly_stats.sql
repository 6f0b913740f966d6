SELECT station_id, year, year_month, count(*) AS readings,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       mode(temperature ORDER BY temperature DESC) AS mode_temperature
FROM clean_series ANTI JOIN spike_readings USING (reading_id)
GROUP BY ALL
