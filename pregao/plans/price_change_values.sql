-- Typed price changes as of 2024-12-31: one row per ticker and period with a day in it.
WITH d AS (
  SELECT ticker, day, close FROM (
    SELECT ticker, CAST(ts AS DATE) AS day, close,
           row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                              ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t
  WHERE rn = 1),
lastd AS (SELECT ticker, max(day) AS last_day FROM d GROUP BY ticker),
lastc AS (SELECT d.ticker, d.day AS last_day, d.close AS last_close
          FROM d JOIN lastd l ON d.ticker = l.ticker AND d.day = l.last_day),
recent AS (SELECT ticker, day,
                  row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS k
           FROM d WHERE day >= DATE '2024-11-30'),
bases AS (
  SELECT ticker, '5d' AS period, min(day) AS base_day FROM recent WHERE k <= 5 GROUP BY ticker
  UNION ALL SELECT ticker, '1m', min(day) FROM d WHERE day >= DATE '2024-11-30' GROUP BY ticker
  UNION ALL SELECT ticker, '6m', min(day) FROM d WHERE day >= DATE '2024-06-30' GROUP BY ticker
  UNION ALL SELECT ticker, 'ytd', min(day) FROM d WHERE day >= DATE '2024-01-01' GROUP BY ticker
  UNION ALL SELECT ticker, '1y', min(day) FROM d WHERE day >= DATE '2023-12-31' GROUP BY ticker
  UNION ALL SELECT ticker, '5y', min(day) FROM d WHERE day >= DATE '2019-12-31' GROUP BY ticker),
v AS (
  SELECT b.ticker, b.period, b.base_day, d.close AS base_close, c.last_day, c.last_close,
         round((round(c.last_close * 100) / 100 - round(d.close * 100) / 100)
               / nullif(round(d.close * 100) / 100, 0) * 100 * 100) / 100 AS change_pct
  FROM bases b
  JOIN d ON d.ticker = b.ticker AND d.day = b.base_day
  JOIN lastc c ON c.ticker = b.ticker)
SELECT ticker, period, base_day, base_close, last_day, last_close,
       CASE WHEN change_pct = 0 THEN 0.0 ELSE change_pct END AS change_pct
FROM v
