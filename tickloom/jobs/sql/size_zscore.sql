SELECT id, ts, symbol, size, n AS baseline_ticks, zscore AS size_zscore FROM {{size_moments}}
