-- Dividend history through 2024, gaps filled with zero, full and last-five-year scopes.
WITH names AS (SELECT ticker, min(company_name) AS company_name
               FROM company_metrics WHERE ticker IS NOT NULL GROUP BY ticker),
firsts AS (SELECT y.ticker, min(y.year) AS first_year
           FROM dividend_yields y JOIN names n ON n.ticker = y.ticker GROUP BY y.ticker),
spine AS (SELECT f.ticker, g.year
          FROM firsts f, LATERAL (SELECT unnest(range(f.first_year, 2025)) AS year) g),
yv AS (SELECT ticker, year, max(yield_pct) AS v FROM dividend_yields GROUP BY ticker, year),
av AS (SELECT ticker, year, max(amount) AS v FROM dividend_amounts GROUP BY ticker, year),
filled AS (
  SELECT s.ticker, s.year,
         CASE WHEN yv.ticker IS NULL THEN 0.0 ELSE yv.v END AS yield_pct,
         CASE WHEN av.ticker IS NULL THEN 0.0 ELSE av.v END AS amount
  FROM spine s
  LEFT JOIN yv ON yv.ticker = s.ticker AND yv.year = s.year
  LEFT JOIN av ON av.ticker = s.ticker AND av.year = s.year)
SELECT f.ticker, f.ticker || '    -    ' || n.company_name AS label, CAST(f.year AS BIGINT) AS year,
       f.yield_pct, f.amount, sc.scope
FROM filled f JOIN names n ON n.ticker = f.ticker
JOIN (SELECT 'HISTÓRICO COMPLETO' AS scope, 0 AS from_year
      UNION ALL SELECT 'HISTÓRICO ÚLTIMOS 5 ANOS', 2020) sc ON f.year >= sc.from_year
