SELECT id, ts, symbol, price,
       quantile_disc(CASE WHEN price > 0 THEN price END, 0.5)
           OVER (PARTITION BY symbol, date_trunc('minute', ts)) AS median_price,
       if(price <= 0, 'not_positive', 'far_from_median') AS reason
FROM ticks
WHERE order_type <> 'CANCEL'
QUALIFY price <= 0 OR abs(price - median_price) * 5 > median_price
