WITH boxes AS (
    SELECT station_id, year_month, count(*) AS readings,
           list(temperature ORDER BY temperature) AS sorted,
           sorted[1] AS lowest,
           sorted[(readings + 3) // 4] AS q1,
           sorted[(readings + 1) // 2] AS median,
           sorted[(3 * readings + 3) // 4] AS q3,
           sorted[-1] AS highest,
           1.5::DOUBLE * (q3::DOUBLE - q1::DOUBLE) AS reach
    FROM usable_readings
    GROUP BY station_id, year_month
)
SELECT * EXCLUDE (sorted, reach),
       len(list_filter(sorted, lambda t: t < q1 - reach OR t > q3 + reach)) AS outliers
FROM boxes
