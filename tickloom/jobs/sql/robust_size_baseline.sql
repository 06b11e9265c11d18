WITH RECURSIVE passes AS (
    SELECT symbol, size, count(*) AS copies, 0 AS pass FROM ticks GROUP BY ALL
    UNION ALL
    SELECT symbol, size, copies, pass + 1
    FROM (SELECT *, sum(copies) OVER s AS n, sum(copies * size) OVER s AS total,
                 sum(copies::HUGEINT * size * size) OVER s AS squares,
                 (n * size - total) * (n * size - total) * (n - 1)
                     > 9 * n * (n * squares - total * total) AS outlier
          FROM passes WINDOW s AS (PARTITION BY symbol))
    QUALIFY NOT outlier AND bool_or(outlier) OVER (PARTITION BY symbol)
), kept AS (
    SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY symbol)
)
SELECT t.symbol, count(k.size) AS kept_ticks, count(*) - count(k.size) AS dropped_ticks,
       max(pass) AS rounds, avg(k.size) AS mean_size, stddev_samp(k.size) AS stddev_size,
       max(k.size) AS max_size
FROM ticks t LEFT JOIN kept k ON k.symbol = t.symbol AND k.size = t.size
GROUP BY t.symbol
