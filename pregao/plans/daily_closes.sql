-- One bar per ticker and day: the day's latest bar, ties broken by values (NULL lowest).
SELECT ticker, day, ts, open, high, low, close, volume, adjusted_close, rows FROM (
  SELECT *, CAST(ts AS DATE) AS day,
         count(*) OVER (PARTITION BY ticker, CAST(ts AS DATE)) AS rows,
         row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
           ORDER BY ts DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                    low DESC NULLS LAST, volume DESC NULLS LAST,
                    adjusted_close DESC NULLS LAST) AS rn
  FROM price_bars WHERE ts IS NOT NULL) t
WHERE rn = 1
