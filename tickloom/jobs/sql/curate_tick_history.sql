WITH screened AS (
    SELECT *, CASE
        WHEN id > min(id) OVER (PARTITION BY ts, symbol, side, price, size, order_type, order_id)
            THEN 'copies'
        WHEN side NOT IN ('BUY', 'SELL') OR order_type NOT IN ('LIMIT', 'MARKET', 'CANCEL')
             OR price < 1 OR size < 1 THEN 'out_of_domain'
        WHEN order_type = 'CANCEL' THEN 'cancel'
        ELSE 'print' END AS kind
    FROM ticks
), judged AS (
    SELECT *, if(kind = 'print' AND abs(price - middle) * 5 > middle, 'bad_prints', kind) AS fate
    FROM (SELECT *, quantile_disc(CASE WHEN kind = 'print' THEN price END, 0.5)
                        OVER (PARTITION BY symbol, date_trunc('minute', ts)) AS middle
          FROM screened)
)
SELECT make_timestamp(epoch_us(ts))::DATE AS tick_date, symbol,
       count(*) FILTER (fate = 'copies') AS copies,
       count(*) FILTER (fate = 'out_of_domain') AS out_of_domain,
       count(*) FILTER (fate = 'bad_prints') AS bad_prints,
       count(*) FILTER (fate IN ('print', 'cancel')) AS kept_ticks,
       first(price ORDER BY ts, id) FILTER (fate = 'print') AS open,
       max(price) FILTER (fate = 'print') AS high,
       min(price) FILTER (fate = 'print') AS low,
       last(price ORDER BY ts, id) FILTER (fate = 'print') AS close,
       (sum(size) FILTER (fate = 'print'))::BIGINT AS volume
FROM judged
GROUP BY ALL
