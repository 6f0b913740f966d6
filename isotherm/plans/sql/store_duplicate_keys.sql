SELECT station_id, year_month, count(*) AS stored_rows,
       count(DISTINCT file_name) AS files, count(DISTINCT cells) AS versions,
       min(average_temperature) AS lowest_average, max(average_temperature) AS highest_average
FROM typed_store
GROUP BY ALL
HAVING count(*) > 1
