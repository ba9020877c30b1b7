-- Every bar at its ticker's greatest timestamp, repeats kept.
SELECT b.* FROM price_bars b
JOIN (SELECT ticker, max(ts) AS ts FROM price_bars WHERE ts IS NOT NULL GROUP BY ticker) m
  ON m.ticker = b.ticker AND m.ts = b.ts
