WITH sums AS (
    SELECT symbol, ts_bucket, close, (close * 10000)::HUGEINT AS units,
           CASE WHEN count(*) OVER latest = 20 THEN sum(units) OVER latest END AS total,
           20 * sum(units * units) OVER latest - total * total AS scatter,
           20 * units - total AS lead
    FROM stored_candles
    WINDOW latest AS (PARTITION BY symbol ORDER BY ts_bucket ROWS 19 PRECEDING)
)
SELECT symbol, ts_bucket, close,
       total / 200000 AS mean_close, sqrt(scatter) / 200000 AS stddev_close,
       CASE WHEN lead * lead <= 4 * scatter THEN 'inside'
            WHEN lead > 0 THEN 'above'
            WHEN lead < 0 THEN 'below'
       END AS band
FROM sums
