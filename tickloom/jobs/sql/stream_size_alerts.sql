WITH moments AS (
    SELECT id, symbol, size, count(*) OVER latest AS n, sum(size) OVER latest AS total,
           n * sum(size::BIGINT * size) OVER latest - total * total AS scatter
    FROM ticks
    WINDOW latest AS (PARTITION BY symbol ORDER BY id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
SELECT id, symbol, size, n::INT AS baseline_ticks,
       (n * size - total) / n / sqrt(scatter / (n * (n - 1))) AS score
FROM moments
WHERE n >= 30 AND scatter > 0
  AND (n * size - total) * (n * size - total) * (n - 1) >= 9 * n * scatter
