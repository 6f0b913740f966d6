WITH styles (metric, label, color, linestyle) AS (
    VALUES ('average_temperature', 'Average Temperature', 'b', '-'),
           ('mode_temperature', 'Mode Temperature', 'r', '--'),
           ('median_temperature', 'Median Temperature', 'g', '-.')
), numbers AS (
    SELECT *, number::VARCHAR::DECIMAL(34, 20) * 10 AS tenths
    FROM typed_store
    UNPIVOT (number FOR metric IN (average_temperature, mode_temperature, median_temperature))
)
SELECT station_id, year, year_month, metric, label, color, linestyle,
       (row_number() OVER (PARTITION BY station_id, year, metric ORDER BY year_month))::INTEGER
           AS seq,
       avg(if(abs(tenths % 2) = 0.5, trunc(tenths), round(tenths))::DOUBLE / 10) AS value,
       count(*) AS stored_rows
FROM numbers
JOIN styles USING (metric)
GROUP BY station_id, year, year_month, metric, label, color, linestyle
