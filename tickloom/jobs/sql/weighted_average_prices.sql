WITH held AS (
    SELECT symbol, price::DECIMAL(30, 4) AS price, size, date_trunc('minute', ts) AS minute_start,
           epoch_us(coalesce(lead(ts) OVER (PARTITION BY symbol, minute_start ORDER BY ts, id),
                             minute_start + INTERVAL 1 MINUTE)) - epoch_us(ts) AS micros
    FROM ticks
    WHERE order_type <> 'CANCEL' AND price > 0 AND size > 0
)
SELECT symbol, minute_start, sum(size)::BIGINT AS volume, sum(price * size) / sum(size) AS vwap,
       sum(price * micros) / sum(micros) AS twap,
       sum(sum(price * size)) OVER today / sum(sum(size)) OVER today AS day_vwap
FROM held
GROUP BY symbol, minute_start
WINDOW today AS (PARTITION BY symbol, floor(epoch(minute_start) / 86400) ORDER BY minute_start)
