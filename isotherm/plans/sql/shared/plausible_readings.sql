SELECT * FROM usable_readings WHERE temperature BETWEEN -90 AND 60
