SELECT station_id, day, mean AS daily_mean, (count(*) OVER period)::INTEGER AS days,
       avg(mean) OVER period AS rolling_mean,
       quantile_disc(mean, 0.5) OVER period AS rolling_median,
       max(high) OVER period - min(low) OVER period AS rolling_range
FROM daily_summary
WINDOW period AS (PARTITION BY station_id ORDER BY day
                  RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
