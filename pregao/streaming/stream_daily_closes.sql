-- One close per ticker and day over the whole table, with the day's row count.
SELECT ticker, day, ts, close, bars FROM (
  SELECT ticker, CAST(ts AS DATE) AS day, ts, close,
         count(*) OVER (PARTITION BY ticker, CAST(ts AS DATE)) AS bars,
         row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                            ORDER BY ts DESC, close DESC NULLS LAST) AS rn
  FROM price_bars WHERE ts IS NOT NULL) t
WHERE rn = 1
