-- Close series as of 2024-12-31: one row per period, listed ticker and day in the period.
WITH d AS (
  SELECT ticker, day, close FROM (
    SELECT ticker, CAST(ts AS DATE) AS day, close,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                              ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t
  WHERE rn = 1),
s5 AS (SELECT ticker, day, close FROM (
         SELECT ticker, day, close,
                row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS k
         FROM d WHERE day >= DATE '2024-12-16') t WHERE k <= 5),
labelled AS (
  SELECT '5 Dias' AS period, ticker, day, close FROM s5
  UNION ALL SELECT '1 Mês', ticker, day, close FROM d WHERE day >= DATE '2024-11-30'
  UNION ALL SELECT '6 Mêses', ticker, day, close FROM d WHERE day >= DATE '2024-06-30'
  UNION ALL SELECT 'YTD', ticker, day, close FROM d WHERE day >= DATE '2024-01-01'
  UNION ALL SELECT '1 Ano', ticker, day, close FROM d WHERE day >= DATE '2023-12-31'
  UNION ALL SELECT '5 Anos', ticker, day, close FROM d WHERE day >= DATE '2019-12-31'),
names AS (SELECT ticker, min(company_name) AS company_name
          FROM company_metrics WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT l.period, l.ticker, l.day,
       CASE WHEN round(l.close * 100) / 100 = 0 THEN 0.0 ELSE round(l.close * 100) / 100 END AS close,
       l.ticker || '    -    ' || n.company_name AS label
FROM labelled l JOIN names n ON n.ticker = l.ticker
