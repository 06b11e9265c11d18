SELECT record_id,
       strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%S.%f0Z') AS wire_ts, order_id,
       concat('{"ts":"', wire_ts, '","symbol":', to_json(symbol), ',"side":', to_json(side),
              ',"price":', price, ',"size":', size, ',"order_type":', to_json(order_type),
              ',"order_id":"', order_id, '"}') AS body
FROM {{conform_outbox_ticks}}
WHERE status = 'ok'
