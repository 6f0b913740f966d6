SELECT station_id, measured_at, temperature, partition_id, msg_offset,
       count(*) OVER station AS messages
FROM usable_messages
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (
    station ORDER BY measured_at DESC, appended_at DESC, partition_id DESC, msg_offset DESC) = 1
