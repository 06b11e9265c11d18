WITH asked AS (
    SELECT symbol, unnest([1, 5, 30]) AS lookback_min
    FROM (VALUES ('QVORNX'), ('QYRRAX'), ('UNLISTED')) s(symbol)
)
SELECT a.symbol, lookback_min, count(id) AS total_ticks,
       count(*) FILTER (order_type = 'CANCEL') AS cancels,
       count(*) FILTER (order_type = 'LIMIT') AS limits,
       count(*) FILTER (order_type = 'MARKET') AS markets,
       coalesce(avg(price), 0) AS avg_price, cancels / greatest(total_ticks, 1) AS cancel_ratio
FROM asked a
LEFT JOIN ticks t
    ON t.symbol = a.symbol AND ts >= TIMESTAMPTZ '2024-03-05 00:30:00+00' - to_minutes(lookback_min)
GROUP BY 1, 2
