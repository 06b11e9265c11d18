SELECT m.id, m.ts, m.symbol, m.side, count(*) AS cancels, sum(c.size)::BIGINT AS cancelled_size,
       min(c.ts) AS first_cancel_ts
FROM ticks m
JOIN ticks c ON c.symbol = m.symbol AND c.ts > m.ts AND c.ts <= m.ts + INTERVAL 5 SECOND
            AND c.side = CASE m.side WHEN 'BUY' THEN 'SELL' WHEN 'SELL' THEN 'BUY' END
WHERE m.order_type = 'MARKET' AND c.order_type = 'CANCEL' AND c.size >= 500
GROUP BY ALL
