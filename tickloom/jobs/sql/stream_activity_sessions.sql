WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) > INTERVAL 30 SECOND AS opens
    FROM ticks
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts) AS stretch FROM gaps
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS total_ticks,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       sum(if(order_type = 'CANCEL', 0, size))::BIGINT AS volume
FROM numbered
GROUP BY symbol, stretch
