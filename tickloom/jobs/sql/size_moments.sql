-- Each tick's squared z-score as the exact fraction above / below.
SELECT id, ts, symbol, size, n,
       (n * size - total) * (n * size - total) * (n - 1) AS above,
       nullif(n * (n * squares - total * total), 0) AS below,
       sign(n * size - total) * sqrt(above / below) AS zscore
FROM (SELECT *, count(*) OVER before AS n, sum(size) OVER before AS total,
             sum(size::BIGINT * size) OVER before AS squares
      FROM ticks
      WINDOW before AS (PARTITION BY symbol ORDER BY epoch_us(ts)
                        RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING))
