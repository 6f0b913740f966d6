SELECT reading_id, station_id, measured_at, temperature,
       lag(temperature) OVER series AS previous_temperature,
       lead(temperature) OVER series AS next_temperature
FROM clean_series
WINDOW series AS (PARTITION BY station_id ORDER BY measured_at)
QUALIFY measured_at - lag(measured_at) OVER series <= INTERVAL 24 HOUR
    AND lead(measured_at) OVER series - measured_at <= INTERVAL 24 HOUR
    AND (temperature::DOUBLE - greatest(previous_temperature, next_temperature) > 10
         OR least(previous_temperature, next_temperature) - temperature::DOUBLE > 10)
