WITH centred AS (
    SELECT *, year - avg(year) OVER same_month AS x, mean - avg(mean) OVER same_month AS y
    FROM monthly_summary
    WINDOW same_month AS (PARTITION BY station_id, month)
), fits AS (
    SELECT station_id, sum(x * y) / nullif(sum(x * x), 0) AS slope,
           count(*) - count(DISTINCT month) - 1 AS freedom
    FROM centred
    GROUP BY ALL
)
SELECT station_id, count(*)::INTEGER AS months, min(year) AS first_year, max(year) AS last_year,
       10 * slope AS degrees_per_decade,
       CASE WHEN freedom >= 1 THEN 10 * sqrt(sum((y - slope * x) ** 2) / freedom / sum(x * x)) END
           AS standard_error
FROM centred
JOIN fits USING (station_id)
GROUP BY station_id, slope, freedom
