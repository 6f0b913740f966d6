WITH cells AS (
    SELECT measured_at, station_id, avg(temperature) AS value
    FROM wide_cells
    WHERE measured_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS times,
       avg(a.value - b.value) AS mean_difference,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells AS a
JOIN cells AS b ON a.measured_at = b.measured_at AND a.station_id < b.station_id
GROUP BY ALL
