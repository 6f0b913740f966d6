SELECT * REPLACE (if(temperature = 0, 0, temperature)::FLOAT AS temperature),
       year(measured_at)::INTEGER AS year,
       strftime(measured_at, '%Y-%m') AS year_month,
       time_bucket(INTERVAL 10 SECOND, appended_at) AS poll_start
FROM decoded_messages
WHERE station_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(temperature)
