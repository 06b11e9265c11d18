SELECT symbol, make_timestamp(epoch_us(ts))::DATE AS tick_date,
       first(price ORDER BY ts, id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, id) AS last_price, max(ts) AS last_ts, sum(size)::BIGINT AS volume,
       CASE WHEN open > 0 THEN (last_price - open) / open END AS change_ratio
FROM ticks
WHERE order_type <> 'CANCEL'
GROUP BY 1, 2
