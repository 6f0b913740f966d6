WITH pairs AS (
    SELECT station_id, measured_at AS start, temperature::DOUBLE AS here,
           lead(measured_at) OVER series AS stop, lead(temperature::DOUBLE) OVER series AS there
    FROM clean_series
    WINDOW series AS (PARTITION BY station_id ORDER BY measured_at)
    QUALIFY stop - start <= INTERVAL 3 HOUR
), hours AS (
    SELECT *, date_trunc('hour', start) + to_hours(unnest([1, 2, 3])) AS hour_at FROM pairs
)
SELECT station_id, measured_at AS hour_at, temperature::DOUBLE AS temperature,
       false AS interpolated
FROM clean_series
WHERE measured_at = date_trunc('hour', measured_at)
UNION ALL
SELECT station_id, hour_at, here + (there - here) * epoch(hour_at - start) / epoch(stop - start),
       true
FROM hours
WHERE hour_at < stop
