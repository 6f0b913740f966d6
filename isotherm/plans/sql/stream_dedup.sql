SELECT DISTINCT station_id, measured_at, temperature FROM usable_messages
