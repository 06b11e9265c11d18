WITH steps AS (
    SELECT *,
           2 * counter < lag(counter) OVER (PARTITION BY symbol ORDER BY ts, counter, id) AS opens
    FROM (SELECT *, try_cast(order_id[2:] AS BIGINT) AS counter
          FROM ticks WHERE regexp_full_match(order_id, 'O[0-9]{10}'))
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts, counter, id) AS run_no
    FROM steps
)
SELECT symbol, run_no, min(ts) AS start_ts, max(ts) AS end_ts,
       min(counter) AS min_counter, max(counter) AS max_counter, count(*) AS total_ticks,
       max_counter - min_counter + 1 - count(DISTINCT counter) AS missing,
       total_ticks - count(DISTINCT counter) AS repeats
FROM numbered
GROUP BY symbol, run_no
