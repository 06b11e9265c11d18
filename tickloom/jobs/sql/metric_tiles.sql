SELECT symbol, format('{:,}', count(kind)) AS ticks_text,
       format('{:,}', count(*) FILTER (kind = 'LIMIT')) AS limits_text,
       format('{:,}', count(*) FILTER (kind = 'MARKET')) AS markets_text,
       format('{:,}', count(*) FILTER (kind = 'CANCEL')) AS cancels_text,
       printf('%.1f%%', count(*) FILTER (kind = 'CANCEL') / greatest(count(kind), 1) * 100)
           AS cancel_pct_text
FROM (SELECT symbol,
             CASE WHEN ts >= TIMESTAMPTZ '2024-03-05 00:00:00+00' THEN order_type END AS kind
      FROM ticks)
GROUP BY symbol
