WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY symbol, side ORDER BY ts, id) > INTERVAL 5 SECOND
                  AS opens
    FROM ticks
    WHERE order_type IN ('LIMIT', 'CANCEL') AND size >= 500
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol, side ORDER BY ts, id) AS burst
    FROM gaps
)
SELECT symbol, side, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (order_type = 'LIMIT') AS limits,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       sum(size) FILTER (order_type = 'LIMIT')::BIGINT AS placed_size,
       sum(size) FILTER (order_type = 'CANCEL')::BIGINT AS cancelled_size
FROM numbered
GROUP BY symbol, side, burst
HAVING first(order_type ORDER BY ts, id) = 'LIMIT' AND limits >= 3 AND cancels >= 3
