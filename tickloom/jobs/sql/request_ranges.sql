-- Each dashboard request once, with the start of its lookback.
SELECT DISTINCT request_id, symbol, as_of,
       least(greatest(coalesce(lookback_min, 5), 1), 30) AS minutes,
       as_of - to_minutes(minutes) AS cutoff
FROM dashboard_requests
