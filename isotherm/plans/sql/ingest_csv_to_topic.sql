SELECT time_text, station_id, number AS temperature FROM csv_measurements
