-- The checksum is CRC-32 as in gzip. Each byte takes eight steps, and enters in the first of them.
WITH steps AS (
    SELECT *, flatten([[('0x' || digits)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                       FOR digits IN regexp_extract_all(hex(payload), '..')]) AS inputs
    FROM topic_messages
), messages AS (
    SELECT *, xor(4294967295, list_reduce(
        inputs,
        lambda rest, input: xor(xor(rest, input) >> 1, (xor(rest, input) & 1) * 3988292384),
        4294967295)) AS checksum
    FROM steps
)
SELECT partition_id,
       appended_at::DATE AS day,
       count(*) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (payload IS NULL) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       coalesce(sum(checksum), 0)::BIGINT AS checksum
FROM messages
GROUP BY partition_id, day
