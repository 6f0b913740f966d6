-- Every line with its trimmed cells, its file's labels, and its time.
WITH split AS (
    SELECT file_id, line_no,
           list_transform(string_split(line_text, ','), lambda cell: trim(cell, ' ')) AS cells
    FROM csv_lines
)
SELECT line.*, coalesce(header.cells, []) AS labels,
       line.cells[list_position(labels, 'MESS_DATUM')] AS time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS measured_at
FROM split AS line
LEFT JOIN split AS header ON header.file_id = line.file_id AND header.line_no = 1
