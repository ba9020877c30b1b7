-- Usable bars of every quote payload: first result only, all seven keys, non-NULL date,
-- not all six values NULL; ticker is the requested one.
WITH h AS (
  SELECT payload_id, run_id, fetched_at, ticker,
         json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice') AS hdp
  FROM quote_payloads
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.results')) = 'ARRAY'
    AND json_type(json_extract(body, '$.results[0]')) = 'OBJECT'
    AND json_type(json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice')) = 'ARRAY'),
e AS (SELECT payload_id, run_id, fetched_at, ticker, hdp,
             unnest(range(CAST(json_array_length(hdp) AS BIGINT))) AS i FROM h),
b AS (SELECT payload_id, run_id, fetched_at, ticker, CAST(i + 1 AS BIGINT) AS position,
             json_extract(hdp, '$[' || i || ']') AS bar FROM e),
v AS (
  SELECT payload_id, position, run_id, fetched_at, ticker,
         make_timestamp(CAST(TRY_CAST(bar ->> 'date' AS DOUBLE) AS BIGINT) * 1000000) AS ts,
         TRY_CAST(bar ->> 'open' AS DOUBLE) AS open,
         TRY_CAST(bar ->> 'high' AS DOUBLE) AS high,
         TRY_CAST(bar ->> 'low' AS DOUBLE) AS low,
         TRY_CAST(bar ->> 'close' AS DOUBLE) AS close,
         TRY_CAST(bar ->> 'volume' AS DOUBLE) AS volume,
         TRY_CAST(bar ->> 'adjustedClose' AS DOUBLE) AS adjusted_close
  FROM b
  WHERE json_type(bar) = 'OBJECT'
    AND json_exists(bar, '$.date') AND json_exists(bar, '$.open') AND json_exists(bar, '$.high')
    AND json_exists(bar, '$.low') AND json_exists(bar, '$.close')
    AND json_exists(bar, '$.volume') AND json_exists(bar, '$.adjustedClose')
    AND TRY_CAST(bar ->> 'date' AS DOUBLE) IS NOT NULL)
SELECT * FROM v
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
   OR volume IS NOT NULL OR adjusted_close IS NOT NULL
