WITH quotes AS (
    SELECT symbol, side, ts, last(price ORDER BY id) AS price
    FROM ticks WHERE order_type = 'LIMIT' GROUP BY ALL
), prices AS (
    SELECT symbol, ts, last(price ORDER BY id) AS price
    FROM ticks WHERE order_type <> 'CANCEL' GROUP BY ALL
), trades AS (
    SELECT *, if(side = 'BUY', 'SELL', 'BUY') AS opposite, if(side = 'BUY', 1, -1) AS direction
    FROM ticks WHERE order_type = 'MARKET' AND side IN ('BUY', 'SELL')
)
SELECT m.id, m.symbol,
       CASE WHEN q.ts >= m.ts - INTERVAL 5 SECOND THEN q.price END AS quote_price,
       CASE WHEN p.ts > m.ts THEN p.price END AS later_price,
       (direction * (m.price - quote_price))::DECIMAL(13, 4) AS slippage,
       (direction * (later_price - m.price))::DECIMAL(13, 4) AS markout
FROM trades m
ASOF LEFT JOIN quotes q ON q.symbol = m.symbol AND q.side = m.opposite AND q.ts < m.ts
ASOF LEFT JOIN prices p ON p.symbol = m.symbol AND p.ts <= m.ts + INTERVAL 5 SECOND
