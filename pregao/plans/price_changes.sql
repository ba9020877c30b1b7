-- Price-change report as of 2024-12-31: last close and six period changes per ticker.
WITH d AS (
  SELECT ticker, day, close FROM (
    SELECT ticker, CAST(ts AS DATE) AS day, close,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                              ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t
  WHERE rn = 1),
lastd AS (SELECT ticker, max(day) AS last_day FROM d GROUP BY ticker),
lastc AS (SELECT d.ticker, d.close AS price
          FROM d JOIN lastd l ON d.ticker = l.ticker AND d.day = l.last_day),
recent AS (SELECT ticker, day,
                  row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS k
           FROM d WHERE day >= DATE '2024-11-30'),
bases AS (
  SELECT ticker, '5d' AS p, min(day) AS bday FROM recent WHERE k <= 5 GROUP BY ticker
  UNION ALL SELECT ticker, '1m', min(day) FROM d WHERE day >= DATE '2024-11-30' GROUP BY ticker
  UNION ALL SELECT ticker, '6m', min(day) FROM d WHERE day >= DATE '2024-06-30' GROUP BY ticker
  UNION ALL SELECT ticker, 'ytd', min(day) FROM d WHERE day >= DATE '2024-01-01' GROUP BY ticker
  UNION ALL SELECT ticker, '1y', min(day) FROM d WHERE day >= DATE '2023-12-31' GROUP BY ticker
  UNION ALL SELECT ticker, '5y', min(day) FROM d WHERE day >= DATE '2019-12-31' GROUP BY ticker),
chg AS (
  SELECT b.ticker, b.p,
         round((round(c.price * 100) / 100 - round(d.close * 100) / 100)
               / nullif(round(d.close * 100) / 100, 0) * 100 * 100) / 100 AS c
  FROM bases b
  JOIN d ON d.ticker = b.ticker AND d.day = b.bday
  JOIN lastc c ON c.ticker = b.ticker),
txt AS (
  SELECT ticker, p,
         CASE WHEN c IS NULL THEN NULL
              WHEN c >= 0 THEN '+' || printf('%.2f', CASE WHEN c = 0 THEN 0.0 ELSE c END) || '%'
              ELSE printf('%.2f', c) || '%' END AS t
  FROM chg),
names AS (SELECT ticker, min(company_name) AS company_name
          FROM company_metrics WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT c.ticker, c.price,
       max(CASE WHEN t.p = '5d' THEN t.t END) AS change_5d,
       max(CASE WHEN t.p = '1m' THEN t.t END) AS change_1m,
       max(CASE WHEN t.p = '6m' THEN t.t END) AS change_6m,
       max(CASE WHEN t.p = 'ytd' THEN t.t END) AS change_ytd,
       max(CASE WHEN t.p = '1y' THEN t.t END) AS change_1y,
       max(CASE WHEN t.p = '5y' THEN t.t END) AS change_5y,
       c.ticker || '    -    ' || n.company_name AS label
FROM lastc c
LEFT JOIN txt t ON t.ticker = c.ticker
LEFT JOIN names n ON n.ticker = c.ticker
GROUP BY c.ticker, c.price, n.company_name
