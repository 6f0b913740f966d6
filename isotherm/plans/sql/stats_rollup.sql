WITH levels (level, station_id, period, temperature) AS (
    SELECT 'station_year', station_id, year_month[1:4], temperature FROM usable_readings
    UNION ALL SELECT 'station', station_id, NULL, temperature FROM usable_readings
    UNION ALL SELECT 'network_month', NULL, year_month, temperature FROM usable_readings
    UNION ALL SELECT 'network_year', NULL, year_month[1:4], temperature FROM usable_readings
    UNION ALL SELECT 'network', NULL, NULL, temperature FROM usable_readings
)
SELECT level, station_id, period, count(*) AS readings,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       mode(temperature ORDER BY temperature DESC) AS mode_temperature
FROM levels
GROUP BY ALL
