-- Every message, with its payload as body if that is a JSON object.
SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
