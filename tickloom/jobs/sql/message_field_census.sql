SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
       END AS json_type,
       count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
       (field_name IN ('price', 'size') AND json_type = 'number')
           OR (field_name IN ('ts', 'symbol', 'side', 'order_type', 'order_id')
               AND json_type = 'string') AS expected
FROM {{message_members}}
GROUP BY 1, 2
