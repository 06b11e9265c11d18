SELECT minute_start, count(*) AS symbols, count(*) FILTER (r > 0) AS advancers,
       count(*) FILTER (r < 0) AS decliners, median(r) AS median_return,
       100 * product(1 + median_return) OVER (ORDER BY minute_start) AS index_level
FROM {{minute_returns}}
GROUP BY minute_start
