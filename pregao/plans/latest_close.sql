-- Distinct closes (NULL included) on each ticker's last day with a bar.
SELECT DISTINCT b.ticker, CAST(b.ts AS DATE) AS day, b.close
FROM price_bars b
JOIN (SELECT ticker, max(CAST(ts AS DATE)) AS day FROM price_bars
      WHERE ts IS NOT NULL GROUP BY ticker) m
  ON m.ticker = b.ticker AND m.day = CAST(b.ts AS DATE)
