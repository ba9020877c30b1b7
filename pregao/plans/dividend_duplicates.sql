-- Ticker-years stored two or more times, per dividend table.
SELECT table_name, ticker, year, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       bool_or(value IS NULL) AS has_null
FROM (SELECT 'dividend_amounts' AS table_name, ticker, year, amount AS value FROM dividend_amounts
      UNION ALL
      SELECT 'dividend_yields', ticker, year, yield_pct FROM dividend_yields) u
GROUP BY table_name, ticker, year HAVING count(*) >= 2
