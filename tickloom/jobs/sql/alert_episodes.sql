WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) > INTERVAL 30 SECOND AS opens
    FROM {{spoofing_alerts}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts) AS episode FROM gaps
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (rule = 'cancel_to_fill') AS ratio_alerts,
       count(*) FILTER (rule = 'size_zscore') AS size_alerts, count(DISTINCT id) AS flagged_ticks
FROM numbered
GROUP BY symbol, episode
