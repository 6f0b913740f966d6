SELECT file_name, station_id, year, year_month,
       average_temperature, temperature_range, median_temperature, mode_temperature, bad_cells
FROM typed_store
