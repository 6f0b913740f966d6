SELECT consumer_id, save_id,
       try_cast(member.key AS BIGINT) AS partition_id,
       try_cast(member.value::VARCHAR AS BIGINT) AS next_offset
FROM offset_files,
     json_each(CASE WHEN try(json_type(body, '$.temperature')) = 'OBJECT'
                    THEN body -> '$.temperature' END) AS member
WHERE regexp_full_match(member.key, '0|[1-9][0-9]{0,8}')
  AND member.type IN ('BIGINT', 'UBIGINT')
  AND next_offset >= 0
