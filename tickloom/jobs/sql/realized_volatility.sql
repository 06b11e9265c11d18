SELECT symbol, time_bucket(INTERVAL 5 MINUTE, t) AS window_start, count(*) AS n_returns,
       sqrt(sum(r * r)) AS volatility, max(abs(r)) AS max_move
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY t)) AS r
      FROM {{second_closes}})
WHERE n > 1
GROUP BY ALL
