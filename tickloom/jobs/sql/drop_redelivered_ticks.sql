SELECT *, count(*) OVER same AS copies
FROM ticks
WINDOW same AS (PARTITION BY ts, symbol, side, price, size, order_type, order_id)
QUALIFY id = min(id) OVER same
