WITH counts AS (
    SELECT station_id, year(measured_at)::INTEGER AS year,
           strftime(measured_at, '%Y-%m') AS year_month,
           if(temperature = 0, 0, temperature)::FLOAT AS mode_temperature, count(*) AS mode_count
    FROM readings
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY station_id, year_month, mode_count) AS tied_values,
       (sum(mode_count) OVER same_month)::BIGINT AS readings
FROM counts
WINDOW same_month AS (PARTITION BY station_id, year_month)
QUALIFY rank() OVER (same_month ORDER BY mode_count DESC, mode_temperature DESC NULLS LAST) = 1
