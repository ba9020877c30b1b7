-- First and last dividend year, span and counts per ticker.
SELECT ticker, min(year) AS first_year, max(year) AS last_year, max(year) - min(year) AS span,
       count(DISTINCT year) AS years, count(*) AS rows, max(year) - min(year) >= 5 AS long_history
FROM dividend_amounts GROUP BY ticker
