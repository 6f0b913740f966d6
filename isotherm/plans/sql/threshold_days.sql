SELECT station_id, year(day)::INTEGER AS year, count(*)::INTEGER AS days,
       count_if(low < 0)::INTEGER AS frost_days, count_if(high < 0)::INTEGER AS ice_days,
       count_if(high >= 25)::INTEGER AS summer_days, count_if(high >= 30)::INTEGER AS hot_days
FROM daily_summary
GROUP BY ALL
