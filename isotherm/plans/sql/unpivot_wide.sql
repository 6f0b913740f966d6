SELECT mess_datum, measured_at, station_id, temperature
FROM wide_cells
WHERE mess_datum <> '' AND NOT isnan(temperature)
