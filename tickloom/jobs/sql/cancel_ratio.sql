SELECT symbol, total_ticks, cancels, limits, markets, avg_price, cancel_ratio
FROM {{dashboard_snapshot}}
WHERE total_ticks > 0
