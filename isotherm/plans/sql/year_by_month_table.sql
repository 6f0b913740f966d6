WITH means AS (
    SELECT station_id, year, month(measured_at) AS month, avg(temperature::DOUBLE) AS mean
    FROM usable_readings
    GROUP BY ALL
)
SELECT *, (t_jan + t_feb + t_mar + t_apr + t_may + t_jun
           + t_jul + t_aug + t_sep + t_oct + t_nov + t_dec) / 12 AS annual
FROM means
PIVOT (max(mean) FOR month IN (1 AS t_jan, 2 AS t_feb, 3 AS t_mar, 4 AS t_apr,
                               5 AS t_may, 6 AS t_jun, 7 AS t_jul, 8 AS t_aug,
                               9 AS t_sep, 10 AS t_oct, 11 AS t_nov, 12 AS t_dec))
