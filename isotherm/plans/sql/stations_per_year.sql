WITH reported AS (
    SELECT station_id, year, count(DISTINCT year_month) AS months,
           min(year) OVER (PARTITION BY station_id) AS first_year
    FROM typed_store
    GROUP BY station_id, year
)
SELECT year, count(*) AS stations,
       count(*) FILTER (months = 12) AS complete_stations,
       count(*) FILTER (year = first_year) AS new_stations,
       (SELECT count(*)
        FROM reported AS prior
        WHERE prior.year = this.year - 1
          AND prior.station_id NOT IN (SELECT station_id FROM reported WHERE year = this.year)
       ) AS dropped_stations
FROM reported AS this
GROUP BY year
