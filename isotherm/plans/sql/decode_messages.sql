SELECT partition_id, msg_offset, measured_at, station_id, temperature FROM decoded_messages
