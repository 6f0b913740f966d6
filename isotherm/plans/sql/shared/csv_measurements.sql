SELECT file_id, line_no, column_no, time_text, measured_at,
       year(measured_at)::INTEGER AS year,
       strftime(measured_at, '%Y-%m') AS year_month,
       try_cast(label AS BIGINT) AS station_id,
       try_cast(cell AS DOUBLE) AS number,
       if(number = 0, 0, number)::FLOAT AS temperature
FROM (
    SELECT file_id, line_no, time_text, measured_at,
           unnest(labels) AS label, unnest(cells) AS cell,
           generate_subscripts(labels, 1) AS column_no
    FROM split_lines
    WHERE line_no > 1 AND time_text <> '' AND len(cells) <= len(labels)
)
WHERE regexp_full_match(label, '[0-9]{1,9}') AND regexp_full_match(cell, '-?[0-9]{1,9}(\.[0-9]+)?')
