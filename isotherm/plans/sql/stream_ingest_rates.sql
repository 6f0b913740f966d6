SELECT partition_id,
       time_bucket(INTERVAL 10 SECOND, appended_at) - to_seconds(10 * steps_back) AS period_start,
       count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (station_id IS NULL OR measured_at IS NULL
                        OR isfinite(temperature) IS NOT TRUE) AS rejected
FROM (SELECT *, unnest(range(12)) AS steps_back FROM decoded_messages)
GROUP BY ALL
