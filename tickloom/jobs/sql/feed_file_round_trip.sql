SELECT ts, symbol, side, price, size, order_type, order_id FROM ticks
