SELECT station_id, year, year_month, temperature, count(*) AS readings
FROM usable_readings
GROUP BY ALL
