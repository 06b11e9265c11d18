SELECT id, ts, symbol, side, price, size, order_type, order_id FROM {{message_ticks}}
