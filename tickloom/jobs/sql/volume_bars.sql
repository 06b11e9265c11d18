SELECT symbol, bar_no, min(ts) AS start_ts, max(ts) AS end_ts,
       first(price ORDER BY ts, id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, id) AS close, sum(size)::BIGINT AS volume, count(*) AS tick_count
FROM (SELECT *, ((sum(size) OVER (PARTITION BY symbol ORDER BY ts, id) - size) // 10000)::BIGINT
                    AS bar_no
      FROM ticks WHERE order_type <> 'CANCEL' AND size > 0)
GROUP BY ALL
