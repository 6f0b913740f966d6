SELECT station_id, year, count(*) AS new_readings,
       count(DISTINCT year_month)::INTEGER AS months, min(appended_at) AS waiting_since
FROM usable_messages
LEFT JOIN saved_positions USING (partition_id)
WHERE msg_offset >= coalesce(saved, 0)
GROUP BY ALL
