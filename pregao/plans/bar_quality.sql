-- Per-ticker quality counts of stored bars.
WITH distinct_rows AS (SELECT DISTINCT * FROM price_bars),
multi AS (
  SELECT ticker, count(*) AS multi_bar_days FROM (
    SELECT ticker, CAST(ts AS DATE) AS day FROM distinct_rows WHERE ts IS NOT NULL
    GROUP BY ticker, CAST(ts AS DATE) HAVING count(*) >= 2) t GROUP BY ticker),
dcount AS (SELECT ticker, count(*) AS d FROM distinct_rows GROUP BY ticker)
SELECT b.ticker, count(*) AS rows,
       count(*) - any_value(dc.d) AS repeated_rows,
       coalesce(any_value(m.multi_bar_days), 0) AS multi_bar_days,
       count(*) FILTER (WHERE b.ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE b.close IS NULL) AS null_close,
       count(*) FILTER (WHERE b.open IS NULL AND b.high IS NULL AND b.low IS NULL
                        AND b.close IS NULL AND b.volume IS NULL
                        AND b.adjusted_close IS NULL) AS all_null,
       count(*) FILTER (WHERE b.close = 0) AS zero_close,
       count(*) FILTER (WHERE b.high < b.low) AS bad_range
FROM price_bars b
JOIN dcount dc ON dc.ticker = b.ticker
LEFT JOIN multi m ON m.ticker = b.ticker
GROUP BY b.ticker
