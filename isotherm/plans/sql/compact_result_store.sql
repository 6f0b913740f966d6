WITH contents AS (
    SELECT file_name, min(written_at) AS first_written_at,
           list_sort(list([station_id, year, year_month, average_temperature, temperature_range,
                           median_temperature, mode_temperature])) AS content
    FROM stored_months
    GROUP BY file_name
), kept AS (
    SELECT first(file_name ORDER BY first_written_at, file_name) AS file_name, count(*) AS copies
    FROM contents
    GROUP BY content
)
SELECT * FROM stored_months JOIN kept USING (file_name)
