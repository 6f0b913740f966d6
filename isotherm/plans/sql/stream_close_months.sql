SELECT station_id, year, year_month, count(*) AS readings,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       mode(temperature ORDER BY temperature DESC) AS mode_temperature
FROM (
    SELECT *, date_trunc('month', measured_at) + INTERVAL 1 MONTH + INTERVAL 48 HOUR AS closes_at
    FROM usable_readings
)
WHERE arrived_at < closes_at AND closes_at <= (SELECT max(arrived_at) FROM readings)
GROUP BY ALL
