WITH months AS (
    SELECT station_id, year, year_month, count(*) AS readings,
           avg(temperature::DOUBLE) AS average_temperature,
           max(temperature) - min(temperature) AS temperature_range,
           quantile_disc(temperature, 0.5) AS median_temperature,
           mode(temperature ORDER BY temperature DESC) AS mode_temperature
    FROM csv_measurements
    WHERE measured_at IS NOT NULL
    GROUP BY ALL
), charted AS (
    SELECT *,
           list_transform(
               [average_temperature::VARCHAR, median_temperature::VARCHAR,
                mode_temperature::VARCHAR],
               lambda text: text::DECIMAL(34, 20) * 10) AS tenths,
           list_transform(
               tenths, lambda t: if(abs(t % 2) = 0.5, trunc(t), round(t))::DOUBLE / 10) AS points
    FROM months
)
SELECT * EXCLUDE (tenths, points),
       points[1] AS chart_average, points[2] AS chart_median, points[3] AS chart_mode
FROM charted
