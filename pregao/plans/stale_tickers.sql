-- Tickers whose last bar day is before 2024-12-16 (15 days before 2024-12-31).
SELECT l.ticker, l.last_day, CAST(DATE '2024-12-31' - l.last_day AS BIGINT) AS age_days,
       l.ticker IN (SELECT ticker FROM company_metrics WHERE ticker IS NOT NULL) AS listed
FROM (SELECT ticker, max(CAST(ts AS DATE)) AS last_day FROM price_bars
      WHERE ts IS NOT NULL GROUP BY ticker) l
WHERE l.last_day < DATE '2024-12-16'
