WITH levels AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, side, price,
           sum(if(order_type = 'LIMIT', size, -size))::BIGINT AS net_size
    FROM ticks
    WHERE order_type IN ('LIMIT', 'CANCEL') AND side IN ('BUY', 'SELL') AND price > 0 AND size > 0
    GROUP BY ALL
    HAVING net_size > 0
)
SELECT symbol, minute_start, side, (row_number() OVER best)::INT AS level_no, price, net_size,
       (sum(net_size) OVER best)::BIGINT AS depth
FROM levels
WINDOW best AS (PARTITION BY symbol, minute_start, side ORDER BY if(side = 'BUY', -price, price))
QUALIFY level_no <= 5
