WITH starts AS (
    SELECT station_id, measured_at,
           coalesce(measured_at - lag(measured_at) OVER series > INTERVAL 48 HOUR, true) AS is_start
    FROM readings
    WHERE station_id IS NOT NULL AND measured_at IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY measured_at)
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY station_id ORDER BY measured_at) AS session
    FROM starts
)
SELECT station_id, min(measured_at) AS first_at, max(measured_at) AS last_at,
       last_at + INTERVAL 48 HOUR AS silent_at, count(*) AS readings
FROM numbered
GROUP BY station_id, session
