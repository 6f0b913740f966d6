SELECT reading_id, station_id, measured_at, temperature,
       year(measured_at)::INTEGER AS year, strftime(measured_at, '%Y-%m') AS year_month
FROM readings
