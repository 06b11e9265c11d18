WITH positions AS (
    SELECT *, if(n < slow_n, 0, sign(sum(close) OVER (run ROWS fast_n - 1 PRECEDING) * slow_n
                                     - sum(close) OVER (run ROWS slow_n - 1 PRECEDING) * fast_n))
                  AS pos
    FROM (SELECT *, unnest([5, 10, 20]) AS fast_n, unnest([20, 50, 100]) AS slow_n
          FROM {{second_closes}})
    WINDOW run AS (PARTITION BY symbol, fast_n ORDER BY t)
), earnings AS (
    SELECT *, pos <> lag(pos, 1, 0) OVER run AS traded,
           coalesce(pos * (lead(close) OVER run - close), 0) AS earned
    FROM positions
    WINDOW run AS (PARTITION BY symbol, fast_n ORDER BY t)
), curve AS (
    SELECT *, sum(earned) OVER (PARTITION BY symbol, fast_n ORDER BY t) AS gained FROM earnings
)
SELECT symbol, fast_n, slow_n, count(*) FILTER (traded) AS trades,
       sum(earned)::DECIMAL(24, 4) AS pnl,
       max(greatest(peak, 0) - gained)::DECIMAL(24, 4) AS max_drawdown
FROM (SELECT *, max(gained) OVER (PARTITION BY symbol, fast_n ORDER BY t) AS peak FROM curve)
GROUP BY ALL
