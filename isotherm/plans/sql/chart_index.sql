SELECT station_id, year,
       'Temperature Metrics in ' || year || ' (Station: ' || station_id || ')' AS title,
       station_id || '/' || year || '/temperature_metrics.png' AS path,
       count(DISTINCT year_month)::INTEGER AS months,
       min(year_month) AS first_month, max(year_month) AS last_month,
       count(*) AS stored_rows, max(written_at) AS last_written_at
FROM typed_store
GROUP BY station_id, year
