SELECT id, ts, symbol, 'cancel_to_fill' AS rule, coalesce(r.cancel_to_fill, cancels) AS score
FROM {{cancel_to_fill}} r
WHERE cancels >= if(markets > 0, 2 * markets, 3)
UNION ALL
SELECT id, ts, symbol, 'size_zscore', zscore FROM {{size_moments}} WHERE above >= 9 * below
