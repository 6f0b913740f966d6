SELECT file_id, station_id, count(*) AS messages,
       min(number) AS min_temperature, max(number) AS max_temperature
FROM csv_measurements
GROUP BY ALL
