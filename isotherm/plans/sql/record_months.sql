WITH extremes AS (
    SELECT *, if(kind = 'high', temperature, -temperature) AS score
    FROM monthly_summary UNPIVOT (temperature FOR kind IN (high, low))
)
SELECT station_id, this.year_month, kind, this.temperature,
       arg_max(prior.temperature, prior.score) AS previous_record,
       first(prior.year ORDER BY prior.score DESC, prior.year) AS previous_year
FROM extremes AS this
JOIN extremes AS prior USING (station_id, month, kind)
WHERE prior.year < this.year
GROUP BY ALL
HAVING bool_and(this.score > prior.score)
