WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY epoch(t) RANGE 300 PRECEDING) AS peak
    FROM {{second_closes}}
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY t) AS run
    FROM falls
    WHERE (peak - close) * 20 >= peak
)
SELECT symbol, min(t) AS start_ts, max(t) AS end_ts, count(*) AS n_closes, min(close) AS low_close,
       first(t ORDER BY close, t) AS low_ts, max((peak - close) / peak) AS max_fall
FROM runs
GROUP BY symbol, run
