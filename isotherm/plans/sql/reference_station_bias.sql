WITH best AS (
    SELECT station_id FROM clean_series GROUP BY ALL ORDER BY count(*) DESC, station_id LIMIT 1
), paired AS (
    SELECT own.station_id, own.year_month,
           CASE WHEN own.measured_at - other.measured_at <= INTERVAL 3 HOUR
                THEN own.temperature::DOUBLE - other.temperature END AS difference
    FROM (FROM clean_series ANTI JOIN best USING (station_id)) AS own
    ASOF LEFT JOIN (FROM clean_series SEMI JOIN best USING (station_id)) AS other
                ON own.measured_at >= other.measured_at
)
SELECT station_id, year_month, (FROM best) AS reference_id,
       count(*) AS readings, count(difference) AS pairs, avg(difference) AS bias
FROM paired
GROUP BY station_id, year_month
