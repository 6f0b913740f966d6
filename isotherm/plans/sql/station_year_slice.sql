SELECT year_month, (dense_rank() OVER (ORDER BY year_month))::INTEGER AS month_seq, file_name,
       average_temperature, temperature_range, median_temperature, mode_temperature
FROM typed_store
WHERE station_id = 164 AND year = 2016
