SELECT partition_id, msg_offset, appended_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN measured_at IS NULL AND station_id IS NULL AND temperature IS NULL
                THEN 'unreadable'
            WHEN measured_at IS NULL THEN 'no_time'
            WHEN station_id IS NULL THEN 'no_station'
            WHEN temperature IS NULL THEN 'no_temperature'
            WHEN NOT isfinite(temperature) THEN 'not_finite'
       END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
