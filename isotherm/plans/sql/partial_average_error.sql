WITH results AS (
    SELECT station_id, year_month, poll_start,
           avg(temperature::DOUBLE) AS average,
           quantile_disc(temperature, 0.5) AS median,
           mode(temperature ORDER BY temperature DESC) AS mode
    FROM usable_messages
    GROUP BY station_id, year_month, ROLLUP (poll_start)
)
SELECT station_id, year_month, count(*) AS polls,
       whole.average AS true_average, whole.median AS true_median, whole.mode AS true_mode,
       avg(poll.average) AS drawn_average, avg(poll.median::DOUBLE) AS drawn_median,
       avg(poll.mode::DOUBLE) AS drawn_mode
FROM results AS whole
JOIN results AS poll USING (station_id, year_month)
WHERE whole.poll_start IS NULL AND poll.poll_start IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
