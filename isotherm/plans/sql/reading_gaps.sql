WITH pauses AS (
    SELECT station_id, measured_at AS gap_start,
           lead(measured_at) OVER (PARTITION BY station_id ORDER BY measured_at) AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS pause
    FROM (SELECT DISTINCT station_id, measured_at FROM usable_readings)
), steps AS (
    SELECT station_id, mode(pause ORDER BY pause) AS step FROM pauses GROUP BY ALL
)
SELECT station_id, gap_start, gap_end, step / 1e6 AS step_seconds, pause // step - 1 AS missed
FROM pauses
JOIN steps USING (station_id)
WHERE pause >= 2 * step
