WITH standing AS (
    SELECT *, count(DISTINCT temperature) OVER same_time > 1 AS displaced_another
    FROM csv_measurements
    WHERE measured_at IS NOT NULL
    WINDOW same_time AS (PARTITION BY station_id, measured_at)
    QUALIFY row_number() OVER (same_time ORDER BY file_id DESC, line_no DESC, column_no DESC) = 1
)
SELECT station_id, year, year_month, count(*) AS readings,
       count(*) FILTER (displaced_another) AS corrected,
       avg(temperature::DOUBLE) AS average_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       quantile_disc(temperature, 0.5) AS median_temperature,
       mode(temperature ORDER BY temperature DESC) AS mode_temperature
FROM standing
GROUP BY ALL
