SELECT save_id, consumer_id, saved_at,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body, '$.temperature') IS DISTINCT FROM 'OBJECT' THEN 'topic_missing'
       END AS reason
FROM offset_files
WHERE reason IS NOT NULL
