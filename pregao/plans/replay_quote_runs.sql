-- History after applying the quote runs of 2024-12-26, 2024-12-27 and 2024-12-30 in order,
-- each cutting every batch ticker at its own earliest batch day.
WITH h AS (
  SELECT payload_id, fetched_at, ticker,
         json_extract(json_extract(body, '$.results[0]'), '$.historicalDataPrice') AS hdp
  FROM quote_payloads
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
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
  SELECT CAST(fetched_at AS DATE) AS run_day, ticker, ts, open, high, low, close, volume,
         adjusted_close, CAST(ts AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY CAST(fetched_at AS DATE), ticker, CAST(ts AS DATE)
                                     ORDER BY ts DESC, fetched_at DESC, payload_id DESC,
                                              position DESC) AS rn
        FROM w) t
  WHERE rn = 1),
h1_cut AS (SELECT ticker, min(day) AS c FROM one WHERE run_day = DATE '2024-12-26' GROUP BY ticker),
h1 AS (
  SELECT p.ticker, p.ts, p.open, p.high, p.low, p.close, p.volume, p.adjusted_close
  FROM price_bars p LEFT JOIN h1_cut k ON k.ticker = p.ticker
  WHERE k.c IS NULL OR p.ts IS NULL OR CAST(p.ts AS DATE) < k.c
  UNION ALL
  SELECT ticker, ts, open, high, low, close, volume, adjusted_close FROM one
  WHERE run_day = DATE '2024-12-26'),
h2_cut AS (SELECT ticker, min(day) AS c FROM one WHERE run_day = DATE '2024-12-27' GROUP BY ticker),
h2 AS (
  SELECT p.ticker, p.ts, p.open, p.high, p.low, p.close, p.volume, p.adjusted_close
  FROM h1 p LEFT JOIN h2_cut k ON k.ticker = p.ticker
  WHERE k.c IS NULL OR p.ts IS NULL OR CAST(p.ts AS DATE) < k.c
  UNION ALL
  SELECT ticker, ts, open, high, low, close, volume, adjusted_close FROM one
  WHERE run_day = DATE '2024-12-27'),
h3_cut AS (SELECT ticker, min(day) AS c FROM one WHERE run_day = DATE '2024-12-30' GROUP BY ticker),
h3 AS (
  SELECT p.ticker, p.ts, p.open, p.high, p.low, p.close, p.volume, p.adjusted_close
  FROM h2 p LEFT JOIN h3_cut k ON k.ticker = p.ticker
  WHERE k.c IS NULL OR p.ts IS NULL OR CAST(p.ts AS DATE) < k.c
  UNION ALL
  SELECT ticker, ts, open, high, low, close, volume, adjusted_close FROM one
  WHERE run_day = DATE '2024-12-30')
SELECT * FROM h3
