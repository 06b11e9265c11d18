-- Each symbol's return in the minutes that directly follow another with a close.
WITH closes AS (
    SELECT symbol, date_trunc('minute', t) AS minute_start,
           (last(close ORDER BY t) * 10000)::BIGINT AS units
    FROM {{second_closes}}
    GROUP BY ALL
)
SELECT c.symbol, c.minute_start, (c.units - p.units) / p.units AS r
FROM closes c
JOIN closes p ON p.symbol = c.symbol AND p.minute_start = c.minute_start - INTERVAL 1 MINUTE
