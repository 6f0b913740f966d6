WITH numbered AS (
    SELECT *,
           [average_temperature, temperature_range, median_temperature, mode_temperature] AS cells,
           list_transform(cells, lambda cell:
               CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(cell AS DOUBLE))
                    THEN try_cast(cell AS DOUBLE) END) AS numbers
    FROM stored_months
    WHERE regexp_full_match(station_id, '[0-9]{1,9}')
      AND regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND year = year_month[1:4]
)
SELECT file_name, written_at, cells, year_month,
       try_cast(station_id AS BIGINT) AS station_id, try_cast(year AS INTEGER) AS year,
       numbers[1] AS average_temperature, numbers[2] AS temperature_range,
       numbers[3] AS median_temperature, numbers[4] AS mode_temperature,
       (list_count(cells) - list_count(numbers))::INTEGER AS bad_cells
FROM numbered
