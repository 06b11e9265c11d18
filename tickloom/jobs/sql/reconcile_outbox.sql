SELECT record_id, symbol, count(id) AS copies, min(id) AS first_id,
       CASE count(id) WHEN 0 THEN 'lost' WHEN 1 THEN 'stored' ELSE 'repeated' END AS status
FROM {{conform_outbox_ticks}} r
LEFT JOIN ticks USING (ts, symbol, side, price, size, order_type, order_id)
WHERE r.status = 'ok'
GROUP BY record_id, symbol
