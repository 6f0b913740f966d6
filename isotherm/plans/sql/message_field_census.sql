WITH fields AS (
    SELECT appended_at, member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string'
                            WHEN 'BIGINT' THEN 'number'
                            WHEN 'UBIGINT' THEN 'number'
                            WHEN 'DOUBLE' THEN 'number'
                            ELSE lower(member.type) END AS json_type
    FROM message_objects, json_each(body) AS member
    -- DuckDB also accepts NaN, Infinity and trailing commas, which JSON doesn't have.
    WHERE NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             '(?i)nan|inf|,\s*[\]}]')
)
SELECT field, json_type, count(*) AS messages,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       [field, json_type] IN (['timestamp', 'string'], ['station_id', 'number'],
                              ['temperature', 'number']) AS expected
FROM fields
GROUP BY field, json_type
