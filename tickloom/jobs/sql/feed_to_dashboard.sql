SELECT as_of, symbol, format('{:,}', count(kind)) AS ticks_text,
       format('{:,}', count(*) FILTER (kind = 'LIMIT')) AS limits_text,
       format('{:,}', count(*) FILTER (kind = 'MARKET')) AS markets_text,
       format('{:,}', count(*) FILTER (kind = 'CANCEL')) AS cancels_text,
       printf('%.1f%%', count(*) FILTER (kind = 'CANCEL') / greatest(count(kind), 1) * 100)
           AS cancel_pct_text,
       count(DISTINCT date_trunc('second', ts)) FILTER (kind <> 'CANCEL') AS candles,
       coalesce(sum(size) FILTER (kind <> 'CANCEL'), 0)::BIGINT AS volume,
       last(price ORDER BY date_trunc('second', ts), batch_id, ts, id) FILTER (kind <> 'CANCEL')
           AS last_close
FROM (SELECT *, CASE WHEN epoch_us(ts) >= epoch_us(as_of) - 300000000 THEN order_type END AS kind
      FROM (SELECT *, TIMESTAMPTZ '2024-03-05 00:30:00+00' + to_seconds(unnest([0, 3])) AS as_of
            FROM {{message_ticks}}))
GROUP BY as_of, symbol
