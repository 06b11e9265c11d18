WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, sum(close) OVER before AS total, count(*) OVER before AS earlier,
           abs(close * earlier - total) * 20 >= total AS breach
    FROM {{second_closes}}
    WINDOW before AS (PARTITION BY symbol ORDER BY epoch(t)
                      RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING)
), halts AS (
    SELECT symbol, min(t) AS halt_start FROM closes WHERE breach GROUP BY symbol
    UNION ALL
    SELECT symbol, min(t)
    FROM halts JOIN closes USING (symbol)
    WHERE breach AND t >= halt_start + INTERVAL 5 MINUTE
    GROUP BY symbol
)
SELECT symbol, halt_start, first(close ORDER BY t) AS trigger_close,
       first(total / earlier ORDER BY t) AS reference_price,
       count(*) FILTER (breach) AS breaches, sum(volume)::BIGINT AS halted_volume
FROM halts JOIN closes USING (symbol)
WHERE t >= halt_start AND t < halt_start + INTERVAL 5 MINUTE
GROUP BY ALL
