SELECT make_timestamp(epoch_us(ts))::DATE AS tick_date, symbol, count(*) AS total_ticks,
       sum(size)::BIGINT AS size_sum, sum(price)::DECIMAL(22, 4) AS price_sum,
       min(id) AS min_id, max(id) AS max_id
FROM ticks
GROUP BY ALL
