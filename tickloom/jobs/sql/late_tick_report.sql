SELECT allowance_sec, count(id) AS late_ticks,
       late_ticks / greatest((SELECT count(*) FROM ticks), 1) AS late_share,
       coalesce(sum(size) FILTER (order_type <> 'CANCEL'), 0)::BIGINT AS late_volume,
       count(DISTINCT (symbol, date_trunc('second', ts))) FILTER (order_type <> 'CANCEL')
           AS affected_candles
FROM (SELECT unnest([0, 2, 10, 60, 300]) AS allowance_sec)
LEFT JOIN {{tick_lateness}} ON lateness > allowance_sec * 1000000
GROUP BY allowance_sec
