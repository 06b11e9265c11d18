SELECT batch_id, count(*) - count(reason) AS msgs, count(reason) AS rejected,
       count(DISTINCT (symbol, date_trunc('second', ts)))
           FILTER (reason IS NULL AND order_type <> 'CANCEL') AS candles
FROM {{decoded_messages}}
GROUP BY batch_id
HAVING msgs > 0
