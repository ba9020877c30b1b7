-- History after the 2024-12-30 quote run: stored rows before the run's earliest day
-- (or with NULL ts), plus the run's bars, one per ticker and day.
WITH h AS (
  SELECT payload_id, fetched_at, ticker,
         json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice') AS hdp
  FROM quote_payloads
  WHERE CAST(fetched_at AS DATE) = DATE '2024-12-30' AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.results')) = 'ARRAY'
    AND json_type(json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice')) = 'ARRAY'),
e AS (SELECT payload_id, fetched_at, ticker, hdp,
             unnest(range(CAST(json_array_length(hdp) AS BIGINT))) AS i FROM h),
b AS (SELECT payload_id, fetched_at, ticker, i AS position,
             json_extract(hdp, '$[' || i || ']') AS bar FROM e),
v AS (
  SELECT payload_id, fetched_at, position, ticker,
         make_timestamp(CAST(TRY_CAST(bar ->> 'date' AS DOUBLE) AS BIGINT) * 1000000) AS ts,
         TRY_CAST(bar ->> 'open' AS DOUBLE) AS open, TRY_CAST(bar ->> 'high' AS DOUBLE) AS high,
         TRY_CAST(bar ->> 'low' AS DOUBLE) AS low, TRY_CAST(bar ->> 'close' AS DOUBLE) AS close,
         TRY_CAST(bar ->> 'volume' AS DOUBLE) AS volume,
         TRY_CAST(bar ->> 'adjustedClose' AS DOUBLE) AS adjusted_close
  FROM b
  WHERE json_type(bar) = 'OBJECT'
    AND json_exists(bar, '$.date') AND json_exists(bar, '$.open') AND json_exists(bar, '$.high')
    AND json_exists(bar, '$.low') AND json_exists(bar, '$.close')
    AND json_exists(bar, '$.volume') AND json_exists(bar, '$.adjustedClose')
    AND TRY_CAST(bar ->> 'date' AS DOUBLE) IS NOT NULL),
w AS (SELECT * FROM v WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL
        OR close IS NOT NULL OR volume IS NOT NULL OR adjusted_close IS NOT NULL),
one AS (
  SELECT ticker, ts, open, high, low, close, volume, adjusted_close, CAST(ts AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE)
                                     ORDER BY ts DESC, fetched_at DESC, payload_id DESC,
                                              position DESC) AS rn
        FROM w) t
  WHERE rn = 1),
cut AS (SELECT min(day) AS c FROM one)
SELECT ticker, ts, open, high, low, close, volume, adjusted_close FROM price_bars
WHERE ts IS NULL OR (SELECT c FROM cut) IS NULL OR CAST(ts AS DATE) < (SELECT c FROM cut)
UNION ALL
SELECT ticker, ts, open, high, low, close, volume, adjusted_close FROM one
