SELECT station_id, year_month,
       count(on_time) AS on_time_readings, count(*) - count(on_time) AS late_readings,
       avg(on_time::DOUBLE) AS first_average,
       quantile_disc(on_time, 0.5) AS first_median,
       mode(on_time ORDER BY on_time DESC) AS first_mode,
       avg(temperature::DOUBLE) AS final_average,
       quantile_disc(temperature, 0.5) AS final_median,
       mode(temperature ORDER BY temperature DESC) AS final_mode
FROM (
    SELECT *, CASE WHEN strftime(arrived_at, '%Y-%m') <= year_month THEN temperature END AS on_time
    FROM usable_readings
)
GROUP BY station_id, year_month
HAVING late_readings > 0
