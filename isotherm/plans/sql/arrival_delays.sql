WITH delays AS (
    SELECT station_id, (epoch_us(arrived_at) - epoch_us(measured_at)) / 1e6 AS delay,
           measured_at < max(measured_at) OVER (
               PARTITION BY station_id ORDER BY epoch_us(arrived_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM readings
    WHERE station_id IS NOT NULL AND measured_at IS NOT NULL
)
SELECT station_id, count(*) AS readings,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay,
       count(*) FILTER (overtaken) AS out_of_order
FROM delays
GROUP BY station_id
