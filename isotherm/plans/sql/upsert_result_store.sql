WITH recomputed AS (
    SELECT station_id, year, year_month,
           avg(temperature::DOUBLE) AS average_temperature,
           max(temperature) - min(temperature) AS temperature_range,
           quantile_disc(temperature, 0.5) AS median_temperature,
           mode(temperature ORDER BY temperature DESC) AS mode_temperature
    FROM usable_messages
    GROUP BY ALL
)
SELECT *, if(EXISTS (SELECT 1 FROM typed_store AS stored
                     WHERE stored.station_id = recomputed.station_id
                       AND stored.year_month = recomputed.year_month),
             'replaced', 'inserted') AS action
FROM recomputed
UNION ALL
SELECT station_id, year, year_month, average_temperature, temperature_range::FLOAT,
       median_temperature::FLOAT, mode_temperature::FLOAT, 'kept'
FROM typed_store
ANTI JOIN recomputed USING (station_id, year_month)
