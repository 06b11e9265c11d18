WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 1000 + 1 AS batch_no,
           CASE WHEN reason IS NULL AND order_type <> 'CANCEL'
                THEN {'symbol': symbol, 'second': date_trunc('second', ts)} END AS candle
    FROM {{decoded_messages}}
)
SELECT batch_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) - count(reason) AS msgs, count(reason) AS rejected,
       count(DISTINCT candle) AS candles, count(DISTINCT candle) FILTER (is_new) AS new_candles
FROM (SELECT *, batch_no = min(batch_no) OVER (PARTITION BY candle) AS is_new FROM numbered)
GROUP BY batch_no
