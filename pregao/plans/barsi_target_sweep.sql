-- Barsi ceiling and upside for targets 4% to 10%, long-history tickers only.
WITH lb AS (
  SELECT ticker, close FROM (
    SELECT ticker, close,
           row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1),
span AS (SELECT ticker FROM dividend_amounts GROUP BY ticker HAVING max(year) - min(year) >= 5),
priced AS (SELECT DISTINCT ticker FROM company_metrics WHERE price > 0 AND sector IS NOT NULL),
yv AS (SELECT ticker, year, max(amount) AS amount FROM dividend_amounts
       WHERE year BETWEEN 2020 AND 2024 GROUP BY ticker, year),
filled AS (SELECT s.ticker, y.year, CASE WHEN yv.ticker IS NULL THEN 0.0 ELSE yv.amount END AS a
           FROM span s CROSS JOIN range(2020, 2025) y(year)
           LEFT JOIN yv ON yv.ticker = s.ticker AND yv.year = y.year),
sums AS (SELECT ticker, sum(a ORDER BY year) AS s FROM filled GROUP BY ticker),
base AS (SELECT su.ticker, su.s, lb.close FROM sums su JOIN lb ON lb.ticker = su.ticker
         WHERE su.ticker IN (SELECT ticker FROM priced)),
t AS (SELECT * FROM (VALUES (4.0), (5.0), (6.0), (7.0), (8.0), (9.0), (10.0)) v(target_pct)),
c AS (SELECT CAST(t.target_pct AS DOUBLE) AS target_pct, b.ticker, b.s / 5 / (t.target_pct / 100) AS ceiling,
             b.s, b.close FROM base b CROSS JOIN t),
u AS (SELECT target_pct, ticker, ceiling,
             CASE WHEN s > 0 AND close > 0
                  THEN round((ceiling - close) / close * 100 * 100) / 100 + 0.0 ELSE 0.0 END AS upside_pct
      FROM c)
SELECT target_pct, ticker, ceiling, upside_pct,
       rank() OVER (PARTITION BY target_pct ORDER BY upside_pct DESC) AS rank
FROM u
