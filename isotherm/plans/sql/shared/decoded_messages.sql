WITH fields AS (
    SELECT *,
           body ->> '$.timestamp' AS time_text,
           regexp_extract(time_text,
                          '^(\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)?)'
                          || '(?:Z|([+-]\d\d:\d\d))?$',
                          ['clock', 'zone']) AS time
    FROM message_objects
)
SELECT partition_id, msg_offset, appended_at, payload,
       CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(make_timestamp(time_text::BIGINT * 1000000))
            ELSE try_cast(time.clock AS TIMESTAMP)
                 - coalesce(try_cast(nullif(time.zone, '').ltrim('+') || ':00' AS INTERVAL),
                            INTERVAL 0 HOUR)
       END AS measured_at,
       CASE WHEN json_type(body, '$.station_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.station_id' AS INTEGER)::BIGINT
       END AS station_id,
       CASE WHEN json_type(body, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> '$.temperature' AS FLOAT)
       END AS temperature
FROM fields
