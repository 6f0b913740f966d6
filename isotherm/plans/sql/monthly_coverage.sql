WITH calendar AS (
    SELECT station_id,
           unnest(generate_series(date_trunc('month', min(measured_at)),
                                  date_trunc('month', max(measured_at)), INTERVAL 1 MONTH)) AS month
    FROM usable_readings
    GROUP BY station_id
)
SELECT calendar.station_id, strftime(month, '%Y-%m') AS year_month,
       count(DISTINCT measured_at) AS times,
       count(DISTINCT measured_at::DATE)::INTEGER AS days_with_data,
       day(last_day(month))::INTEGER AS days_in_month,
       days_with_data = days_in_month AS complete
FROM calendar
LEFT JOIN usable_readings AS reading
       ON reading.station_id = calendar.station_id AND date_trunc('month', measured_at) = month
GROUP BY calendar.station_id, month
