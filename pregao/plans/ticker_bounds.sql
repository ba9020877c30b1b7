-- First and last day, distinct days and rows per ticker.
SELECT ticker, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS rows
FROM price_bars GROUP BY ticker
