WITH records AS (
    SELECT DISTINCT *,
           try_cast(price::VARCHAR AS DECIMAL(12, 4)) AS rounded,
           CASE WHEN order_seq >= 0 THEN printf('O%010d', order_seq) END AS order_id
    FROM outbox_ticks
)
SELECT record_id, ts, symbol, side, rounded AS price, size, order_type, order_id,
       CASE WHEN ts IS NULL OR symbol IS NULL OR side IS NULL OR records.price IS NULL
                 OR size IS NULL OR order_type IS NULL OR order_seq IS NULL THEN 'missing_field'
            WHEN rounded IS NULL OR order_id IS NULL THEN 'bad_type'
            ELSE 'ok'
       END AS status
FROM records
