WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at)
              - row_number() OVER (PARTITION BY station_id, temperature ORDER BY measured_at) AS run
    FROM clean_series
)
SELECT station_id, min(measured_at) AS first_at, max(measured_at) AS last_at,
       count(*) AS readings, temperature
FROM runs
GROUP BY station_id, temperature, run
HAVING count(*) >= 6
