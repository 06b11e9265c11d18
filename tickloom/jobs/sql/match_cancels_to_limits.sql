SELECT c.id AS cancel_id, c.symbol, last(l.id ORDER BY l.ts, l.id) AS limit_id,
       min(epoch_us(c.ts) - epoch_us(l.ts)) AS rested_us
FROM (SELECT * FROM ticks WHERE order_type = 'CANCEL') c
LEFT JOIN (SELECT * FROM ticks WHERE order_type = 'LIMIT') l
    ON l.symbol = c.symbol AND l.side = c.side AND l.price = c.price AND l.size = c.size
   AND (l.ts, l.id) < (c.ts, c.id) AND l.ts >= c.ts - INTERVAL 5 SECOND
GROUP BY ALL
