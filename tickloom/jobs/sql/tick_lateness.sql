-- Ticks with the microseconds by which they trail the newest time that arrived before them.
SELECT *, epoch_us(max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us(ts) AS lateness
FROM ticks
