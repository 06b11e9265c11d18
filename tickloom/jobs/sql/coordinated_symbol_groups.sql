WITH RECURSIVE marks AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS marked
    FROM (SELECT DISTINCT symbol, time_bucket(INTERVAL 5 SECOND, ts) AS moment
          FROM ticks WHERE order_type = 'CANCEL' AND size >= 500)
), linked AS (
    SELECT a.symbol, b.symbol AS other
    FROM marks a JOIN marks b ON a.moment = b.moment AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol, a.marked, b.marked
    HAVING count(*) >= 3 AND 4 * count(*) >= a.marked + b.marked - count(*)
), reached AS (
    SELECT symbol, symbol AS other FROM marks
    UNION
    SELECT r.symbol, l.other FROM reached r JOIN linked l ON l.symbol = r.other
)
SELECT symbol, (SELECT count(*) FROM marks m WHERE m.symbol = r.symbol) AS marked_windows,
       (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol) AS links,
       min(other) AS group_symbol, count(*) AS group_size
FROM reached r
GROUP BY symbol
