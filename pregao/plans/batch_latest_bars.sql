-- Bars of the 2024-12-30 quote run at each ticker's greatest batch timestamp (ties kept).
WITH h AS (
  SELECT payload_id, ticker,
         json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice') AS hdp
  FROM quote_payloads
  WHERE CAST(fetched_at AS DATE) = DATE '2024-12-30'
    AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.results')) = 'ARRAY'
    AND json_type(json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice')) = 'ARRAY'),
b AS (SELECT ticker, json_extract(hdp, '$[' || unnest(range(CAST(json_array_length(hdp) AS BIGINT))) || ']') AS bar
      FROM h),
v AS (
  SELECT ticker,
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
        OR close IS NOT NULL OR volume IS NOT NULL OR adjusted_close IS NOT NULL)
SELECT w.* FROM w JOIN (SELECT ticker, max(ts) AS ts FROM w GROUP BY ticker) m
  ON m.ticker = w.ticker AND m.ts = w.ts
