-- Each symbol's last positive price per second, numbered from 1.
SELECT symbol, date_trunc('second', ts) AS t, last(price ORDER BY ts, id) AS close,
       sum(size)::BIGINT AS volume, row_number() OVER (PARTITION BY symbol ORDER BY t) AS n
FROM ticks
WHERE order_type <> 'CANCEL' AND price > 0
GROUP BY 1, 2
