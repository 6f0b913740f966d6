WITH means AS (
    SELECT station_id, year, year_month, avg(temperature::DOUBLE) AS mean,
           mean - lag(mean) OVER (PARTITION BY station_id, year ORDER BY year_month) AS step
    FROM usable_readings
    GROUP BY station_id, year, year_month
)
SELECT station_id, year, count(*)::INTEGER AS months,
       first(year_month ORDER BY mean DESC, year_month) AS warmest_month,
       first(year_month ORDER BY mean, year_month) AS coldest_month,
       max(mean) - min(mean) AS amplitude, max(abs(step)) AS largest_step
FROM means
GROUP BY ALL
