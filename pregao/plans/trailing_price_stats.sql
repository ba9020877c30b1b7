-- 52-week high/low and 200-session average close per ticker as of 2024-12-31.
WITH d AS (
  SELECT ticker, day, close FROM (
    SELECT ticker, CAST(ts AS DATE) AS day, close,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                              ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '2024-12-31') t
  WHERE rn = 1),
k AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS k FROM d)
SELECT ticker,
       max(close) FILTER (WHERE day >= DATE '2023-12-31') AS high_52w,
       min(close) FILTER (WHERE day >= DATE '2023-12-31') AS low_52w,
       avg(close) FILTER (WHERE k <= 200) AS avg_200,
       count(*) FILTER (WHERE k <= 200) AS sessions_200
FROM k GROUP BY ticker
