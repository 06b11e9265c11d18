SELECT symbol, ts AS silent_from, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS resumed_at,
       epoch_us(coalesce(resumed_at, TIMESTAMPTZ '2024-03-05 00:30:00+00')) - epoch_us(ts)
           AS silent_us
FROM (SELECT DISTINCT symbol, ts FROM ticks WHERE ts <= TIMESTAMPTZ '2024-03-05 00:30:00+00')
QUALIFY silent_us > 60000000
