SELECT symbol, (price - price % 0.01)::DECIMAL(12, 4) AS price_level, sum(size)::BIGINT AS volume,
       sum(if(side = 'BUY', size, 0))::BIGINT AS buy_volume,
       sum(if(side = 'SELL', size, 0))::BIGINT AS sell_volume,
       sum(volume) OVER (PARTITION BY symbol ORDER BY price_level)
           / sum(volume) OVER (PARTITION BY symbol) AS cumulative_share,
       row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, price_level) = 1 AS is_peak
FROM ticks
WHERE order_type <> 'CANCEL' AND price > 0 AND size > 0
GROUP BY 1, 2
