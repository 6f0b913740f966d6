WITH hours AS (
    SELECT station_id, month(measured_at)::INTEGER AS month, hour(measured_at)::INTEGER AS hour,
           count(*) AS readings, avg(temperature::DOUBLE) AS average_temperature
    FROM plausible_readings
    GROUP BY ALL
)
SELECT *, average_temperature - avg(average_temperature) OVER (PARTITION BY station_id, month)
          AS departure
FROM hours
