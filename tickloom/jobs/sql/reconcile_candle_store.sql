SELECT symbol,
       CASE WHEN t.tick_count IS NULL THEN 'only_stored'
            WHEN s.tick_count IS NULL THEN 'only_ticks'
            WHEN s.tick_count > t.tick_count THEN 'overcounted'
            WHEN s.tick_count < t.tick_count THEN 'undercounted'
            ELSE 'same_count'
       END AS status,
       count(*) AS candles, coalesce(sum(s.volume), 0)::BIGINT AS stored_volume,
       coalesce(sum(t.volume), 0)::BIGINT AS tick_volume,
       min(ts_bucket) AS first_bucket, max(ts_bucket) AS last_bucket
FROM stored_candles s FULL JOIN {{candles_by_arrival}} t USING (ts_bucket, symbol)
GROUP BY ALL
