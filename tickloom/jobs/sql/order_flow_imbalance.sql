SELECT symbol, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
       sum(if((side = 'BUY') <> (order_type = 'CANCEL'), size, -size))::BIGINT AS net_flow,
       sum(size)::BIGINT AS gross_size, net_flow / gross_size AS imbalance,
       (sum(net_flow) OVER (PARTITION BY symbol ORDER BY window_start))::BIGINT AS running_flow
FROM ticks
WHERE side IN ('BUY', 'SELL') AND size > 0
GROUP BY 1, 2
