SELECT *
FROM plausible_readings
QUALIFY row_number() OVER (PARTITION BY station_id, measured_at ORDER BY reading_id DESC) = 1
