-- Market calendar: tickers and rows per day with the ISO weekday.
SELECT CAST(ts AS DATE) AS day, count(DISTINCT ticker) AS tickers, count(*) AS rows,
       CAST(isodow(CAST(ts AS DATE)) AS INTEGER) AS weekday
FROM price_bars WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
