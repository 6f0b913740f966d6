SELECT * FROM spike_readings
