SELECT this.station_id, this.year_month, this.mean AS average_temperature,
       avg(this.mean) OVER all_years AS normal,
       (count(*) OVER all_years)::INTEGER AS normal_years,
       this.mean - normal AS anomaly,
       this.mean - prior.mean AS change_on_year
FROM monthly_summary AS this
LEFT JOIN monthly_summary AS prior
       ON (prior.station_id, prior.month, prior.year + 1) = (this.station_id, this.month, this.year)
WINDOW all_years AS (PARTITION BY this.station_id, this.month)
