WITH falls AS (
    SELECT symbol, ts_bucket, close,
           max(close) OVER (PARTITION BY symbol ORDER BY ts_bucket) AS peak,
           ((peak - close) * 10000)::BIGINT / (peak * 10000)::BIGINT AS drawdown
    FROM stored_candles
    WHERE close > 0
), troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, ts_bucket) = 1
)
SELECT symbol, t.drawdown, min(f.ts_bucket) FILTER (f.close = t.peak) AS peak_ts,
       t.peak AS peak_close, t.ts_bucket AS trough_ts, t.close AS trough_close,
       min(f.ts_bucket) FILTER (f.ts_bucket > t.ts_bucket AND f.close >= t.peak) AS recovered_ts
FROM troughs t JOIN falls f USING (symbol)
GROUP BY ALL
