-- Each ticker's five latest days on or after 2024-12-16 with the day's close.
WITH d AS (
  SELECT ticker, day, close FROM (
    SELECT ticker, CAST(ts AS DATE) AS day, close,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                              ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1)
SELECT ticker, day, recency, close FROM (
  SELECT ticker, day, close, row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS recency
  FROM d WHERE day >= DATE '2024-12-16') t
WHERE recency <= 5
