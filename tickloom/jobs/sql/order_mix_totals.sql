SELECT symbol, side, order_type, count(*) AS total_ticks, sum(size)::BIGINT AS total_size,
       avg(price) AS avg_price, total_ticks / (SELECT count(*) FROM ticks) AS tick_share
FROM ticks
GROUP BY CUBE (symbol, side, order_type)
HAVING total_ticks > 0
