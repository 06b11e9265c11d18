SELECT symbol, count(*) AS n_minutes,
       CASE WHEN min(market) < max(market) THEN regr_slope(r, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(r) < max(r) THEN corr(r, market) END
           AS correlation
FROM (SELECT *, median(r) OVER (PARTITION BY minute_start) AS market FROM {{minute_returns}})
GROUP BY symbol
