WITH RECURSIVE months AS (
    SELECT station_id, list_sort(list(DISTINCT (measured_at, temperature))) AS pairs
    FROM plausible_readings
    GROUP BY station_id, year_month
), links AS (
    SELECT DISTINCT a.station_id AS one, b.station_id AS other
    FROM months AS a
    JOIN months AS b USING (pairs)
    WHERE len(pairs) >= 20
), reached (station_id, origin) AS (
    SELECT station_id, station_id FROM months
    UNION
    SELECT other, origin FROM reached JOIN links ON station_id = one
)
SELECT station_id, min(origin) AS group_id, count(*) AS group_size
FROM reached
GROUP BY station_id
