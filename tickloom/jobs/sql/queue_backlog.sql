SELECT date_trunc('second', moment) AS ts_bucket,
       count(*) FILTER (change = 1) AS enqueued, count(*) FILTER (change = -1) AS received,
       (sum(sum(change)) OVER (ORDER BY ts_bucket))::BIGINT AS depth
FROM (SELECT unnest([enqueued_at, received_at]) AS moment, unnest([1, -1]) AS change
      FROM tick_messages WHERE enqueued_at IS NOT NULL)
GROUP BY 1
