-- Five-year (2020-2024) dividend sum, mean over five and paying years per ticker.
WITH t AS (SELECT DISTINCT ticker FROM dividend_amounts),
yv AS (SELECT ticker, year, max(amount) AS v FROM dividend_amounts
       WHERE year BETWEEN 2020 AND 2024 GROUP BY ticker, year),
f AS (SELECT t.ticker, y.year, CASE WHEN yv.ticker IS NULL THEN 0.0 ELSE yv.v END AS v
      FROM t CROSS JOIN range(2020, 2025) y(year)
      LEFT JOIN yv ON yv.ticker = t.ticker AND yv.year = y.year)
SELECT ticker, sum(v ORDER BY year) AS five_year_sum, sum(v ORDER BY year) / 5 AS mean, count(*) FILTER (WHERE v > 0) AS paying_years
FROM f GROUP BY ticker
