WITH judged AS (
    SELECT *, arrived_at >= date_trunc('month', measured_at) + INTERVAL 1 MONTH
                            + to_hours(grace_hours) AS is_late
    FROM usable_readings, unnest([0, 1, 6, 24, 48, 168, 720, 2160]) AS periods(grace_hours)
)
SELECT grace_hours, count(*) AS readings, count(*) FILTER (is_late) AS late_readings,
       count(DISTINCT (station_id, year_month)) AS station_months,
       count(DISTINCT (station_id, year_month)) FILTER (is_late) AS incomplete_months
FROM judged
GROUP BY ALL
