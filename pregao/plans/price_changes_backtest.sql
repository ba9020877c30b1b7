-- One-month and one-year changes replayed at every month end from 2020-01 to 2024-12.
WITH d AS (
  SELECT ticker, day, close FROM (
    SELECT ticker, CAST(ts AS DATE) AS day, close,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                              ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1),
ends AS (SELECT CAST(last_day(CAST(x AS DATE)) AS DATE) AS as_of
         FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(x)),
w AS (SELECT e.as_of, d.ticker, d.day, d.close FROM ends e
      JOIN d ON d.day <= e.as_of AND d.day >= CAST(e.as_of - INTERVAL 1 YEAR AS DATE)),
a AS (
  SELECT as_of, ticker,
         max(day) AS last_day,
         min(day) FILTER (WHERE day >= CAST(as_of - INTERVAL 1 MONTH AS DATE)) AS day_1m,
         min(day) AS day_1y
  FROM w GROUP BY as_of, ticker),
v AS (
  SELECT a.as_of, a.ticker, l.close AS last_close, m.close AS base_1m, y.close AS base_1y
  FROM a JOIN d l ON l.ticker = a.ticker AND l.day = a.last_day
  LEFT JOIN d m ON m.ticker = a.ticker AND m.day = a.day_1m
  JOIN d y ON y.ticker = a.ticker AND y.day = a.day_1y)
SELECT as_of, ticker, last_close,
       round((round(last_close * 100) / 100 - round(base_1m * 100) / 100)
             / nullif(round(base_1m * 100) / 100, 0) * 100 * 100) / 100 + 0.0 AS change_1m,
       round((round(last_close * 100) / 100 - round(base_1y * 100) / 100)
             / nullif(round(base_1y * 100) / 100, 0) * 100 * 100) / 100 + 0.0 AS change_1y
FROM v
