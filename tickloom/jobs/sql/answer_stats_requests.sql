SELECT request_id, minutes AS lookback_min, count(id) AS total_ticks,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       count(*) FILTER (order_type = 'LIMIT') AS limits,
       count(*) FILTER (order_type = 'MARKET') AS markets,
       coalesce(avg(price), 0) AS avg_price, cancels / greatest(total_ticks, 1) AS cancel_ratio
FROM {{request_ranges}} r
LEFT JOIN ticks t ON t.symbol = r.symbol AND ts BETWEEN cutoff AND as_of
GROUP BY 1, 2
