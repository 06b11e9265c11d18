SELECT symbol, rule, count(*) FILTER (broken) AS bad_ticks, bad_ticks / count(*) AS bad_share,
       min(id) FILTER (broken) AS first_id
FROM (SELECT symbol, id, unnest(['side', 'order_type', 'price', 'size', 'order_id']) AS rule,
             unnest([side NOT IN ('BUY', 'SELL'), order_type NOT IN ('LIMIT', 'MARKET', 'CANCEL'),
                     price < 1, size NOT BETWEEN 1 AND 499,
                     NOT regexp_full_match(order_id, 'O[0-9]{10}')]) AS broken
      FROM ticks)
GROUP BY symbol, rule
HAVING bad_ticks > 0
