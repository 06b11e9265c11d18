-- Every message with its typed fields and its reason for rejection, if any.
WITH members AS (
    SELECT *, CASE key
                  WHEN 'size' THEN type LIKE '%BIGINT' AND try_cast(member AS INT) IS NOT NULL
                  WHEN 'price' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                    AND try_cast(member AS DECIMAL(12, 4)) IS NOT NULL
                  ELSE type = 'VARCHAR'
              END AS fits
    FROM {{message_members}}
    WHERE key IN ('ts', 'symbol', 'side', 'price', 'size', 'order_type', 'order_id')
      AND type <> 'NULL'
), fields AS (
    SELECT seq, count(*) AS present, bool_and(fits) AS all_fit,
           regexp_extract(
               max(member) FILTER (key = 'ts'),
               '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
               ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS t,
           max(member) FILTER (key = 'symbol') AS symbol,
           max(member) FILTER (key = 'side') AS side,
           try_cast(max(member) FILTER (key = 'price') AS DECIMAL(12, 4)) AS price,
           try_cast(max(member) FILTER (key = 'size') AS INT) AS size,
           max(member) FILTER (key = 'order_type') AS order_type,
           max(member) FILTER (key = 'order_id') AS order_id
    FROM members
    GROUP BY seq
)
SELECT seq, batch_id, received_at, value, symbol, side, price, size, order_type, order_id,
       try_cast(t.day || ' ' || t.clock || '.' || rpad(t.fraction, 6, '0') AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(t.sign || t.hours AS INT) * 60
                                 + try_cast(t.sign || t.minutes AS INT), 0)) AS ts,
       CASE WHEN value IS NOT NULL AND text IS NULL THEN 'bad_utf8'
            WHEN NOT is_json THEN 'bad_json'
            WHEN NOT is_object OR NOT all_fit THEN 'bad_type'
            WHEN coalesce(present, 0) < 7 THEN 'missing_field'
            WHEN ts IS NULL OR t.day LIKE '0000%' THEN 'bad_timestamp'
       END AS reason
FROM {{parsed_messages}} LEFT JOIN fields USING (seq)
