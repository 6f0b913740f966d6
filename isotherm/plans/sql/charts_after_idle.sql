WITH refreshes AS (
    SELECT appended_at, max(appended_at) OVER (PARTITION BY burst) + INTERVAL 120 SECOND
           AS refreshed_at
    FROM message_bursts
), sent AS (
    SELECT refreshed_at, station_id, year, year_month
    FROM usable_messages
    JOIN refreshes USING (appended_at)
), changed AS (
    SELECT refreshed_at, station_id, year, count(*) AS new_readings FROM sent GROUP BY ALL
)
SELECT changed.*, count(*) AS readings, count(DISTINCT year_month)::INTEGER AS months
FROM changed
JOIN sent USING (station_id, year)
WHERE sent.refreshed_at <= changed.refreshed_at
GROUP BY ALL
