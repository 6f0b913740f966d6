WITH scored AS (
    SELECT *, 'warmest' AS kind, temperature AS score FROM plausible_readings
    UNION ALL
    SELECT *, 'coldest', -temperature FROM plausible_readings
), extremes AS (
    SELECT *
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY year_month, kind, station_id
                               ORDER BY score DESC, measured_at) = 1
)
SELECT year_month, kind,
       (row_number() OVER (PARTITION BY year_month, kind ORDER BY score DESC, station_id))::INTEGER
           AS place,
       station_id, temperature, measured_at
FROM extremes
QUALIFY place <= 3
