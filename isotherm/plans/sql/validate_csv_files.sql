WITH lines AS (
    SELECT *, line_no <> 1 AS is_data, len(cells) > len(labels) OR measured_at IS NULL AS is_bad,
           list_filter(range(1, len(labels) + 1),
                       lambda i: regexp_full_match(labels[i], '[0-9]{1,9}')) AS places,
           if(is_data AND NOT is_bad,
              list_transform(places, lambda i: coalesce(cells[i], '')), []) AS judged,
           len(list_filter(judged, lambda c: c IN ('', 'NA', 'NaN'))) AS empty,
           len(list_filter(judged, lambda c: regexp_full_match(c, '-?[0-9]{1,9}(\.[0-9]+)?')))
               AS good
    FROM split_lines
)
SELECT file_id,
       bool_or(list_contains(labels, 'MESS_DATUM')) AS has_time,
       max(len(places))::INTEGER AS stations,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND is_bad) AS bad_lines,
       sum(good)::BIGINT AS good_cells,
       sum(empty)::BIGINT AS empty_cells,
       sum(len(judged) - good - empty)::BIGINT AS bad_cells
FROM lines
GROUP BY file_id
