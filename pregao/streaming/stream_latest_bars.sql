-- Each ticker's latest bar over the whole table: greatest ts, then values, NULL lowest.
SELECT ticker, ts, open, high, low, close, volume, adjusted_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker
           ORDER BY ts DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                    low DESC NULLS LAST, volume DESC NULLS LAST,
                    adjusted_close DESC NULLS LAST) AS rn
  FROM price_bars WHERE ts IS NOT NULL) t
WHERE rn = 1
