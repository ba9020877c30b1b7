-- Newest header per symbol (greatest fetched_at, then payload id) over all quote payloads.
WITH p AS (
  SELECT payload_id, fetched_at, json_extract(body, '$.results[0]') AS first
  FROM quote_payloads
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.results')) = 'ARRAY'),
h AS (SELECT payload_id, fetched_at, first, json_extract(first, '$.historicalDataPrice') AS hdp
      FROM p WHERE json_type(first) = 'OBJECT'),
usable AS (
  SELECT DISTINCT payload_id FROM (
    SELECT payload_id,
           json_extract(hdp, '$[' || unnest(range(CAST(json_array_length(hdp) AS BIGINT))) || ']') AS bar
    FROM h WHERE json_type(hdp) = 'ARRAY') t
  WHERE json_type(bar) = 'OBJECT'
    AND json_exists(bar, '$.date') AND json_exists(bar, '$.open') AND json_exists(bar, '$.high')
    AND json_exists(bar, '$.low') AND json_exists(bar, '$.close')
    AND json_exists(bar, '$.volume') AND json_exists(bar, '$.adjustedClose')
    AND TRY_CAST(bar ->> 'date' AS DOUBLE) IS NOT NULL),
hdr AS (
  SELECT h.payload_id, h.fetched_at,
         json_extract_string(h.first, '$.symbol') AS symbol,
         json_extract_string(h.first, '$.shortName') AS short_name,
         json_extract_string(h.first, '$.longName') AS long_name,
         json_extract_string(h.first, '$.currency') AS currency,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketPrice') AS DOUBLE) AS regular_market_price,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketDayHigh') AS DOUBLE) AS regular_market_day_high,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketDayLow') AS DOUBLE) AS regular_market_day_low,
         json_extract_string(h.first, '$.regularMarketDayRange') AS regular_market_day_range,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketChange') AS DOUBLE) AS regular_market_change,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketChangePercent') AS DOUBLE) AS regular_market_change_percent,
         json_extract_string(h.first, '$.regularMarketTime') AS regular_market_time,
         TRY_CAST(json_extract_string(h.first, '$.marketCap') AS DOUBLE) AS market_cap,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketVolume') AS DOUBLE) AS regular_market_volume,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketPreviousClose') AS DOUBLE) AS regular_market_previous_close,
         TRY_CAST(json_extract_string(h.first, '$.regularMarketOpen') AS DOUBLE) AS regular_market_open,
         TRY_CAST(json_extract_string(h.first, '$.averageDailyVolume10Day') AS DOUBLE) AS average_daily_volume10_day,
         TRY_CAST(json_extract_string(h.first, '$.averageDailyVolume3Month') AS DOUBLE) AS average_daily_volume3_month,
         TRY_CAST(json_extract_string(h.first, '$.fiftyTwoWeekLowChange') AS DOUBLE) AS fifty_two_week_low_change,
         TRY_CAST(json_extract_string(h.first, '$.fiftyTwoWeekLowChangePercent') AS DOUBLE) AS fifty_two_week_low_change_percent,
         json_extract_string(h.first, '$.fiftyTwoWeekRange') AS fifty_two_week_range,
         TRY_CAST(json_extract_string(h.first, '$.fiftyTwoWeekHighChange') AS DOUBLE) AS fifty_two_week_high_change,
         TRY_CAST(json_extract_string(h.first, '$.fiftyTwoWeekHighChangePercent') AS DOUBLE) AS fifty_two_week_high_change_percent,
         TRY_CAST(json_extract_string(h.first, '$.fiftyTwoWeekLow') AS DOUBLE) AS fifty_two_week_low,
         TRY_CAST(json_extract_string(h.first, '$.fiftyTwoWeekHigh') AS DOUBLE) AS fifty_two_week_high,
         TRY_CAST(json_extract_string(h.first, '$.twoHundredDayAverage') AS DOUBLE) AS two_hundred_day_average,
         TRY_CAST(json_extract_string(h.first, '$.twoHundredDayAverageChange') AS DOUBLE) AS two_hundred_day_average_change,
         TRY_CAST(json_extract_string(h.first, '$.twoHundredDayAverageChangePercent') AS DOUBLE) AS two_hundred_day_average_change_percent
  FROM h WHERE h.payload_id IN (SELECT payload_id FROM usable))
SELECT symbol, payload_id, fetched_at, short_name, long_name, currency, regular_market_price, regular_market_day_high, regular_market_day_low, regular_market_day_range, regular_market_change, regular_market_change_percent, regular_market_time, market_cap, regular_market_volume, regular_market_previous_close, regular_market_open, average_daily_volume10_day, average_daily_volume3_month, fifty_two_week_low_change, fifty_two_week_low_change_percent, fifty_two_week_range, fifty_two_week_high_change, fifty_two_week_high_change_percent, fifty_two_week_low, fifty_two_week_high, two_hundred_day_average, two_hundred_day_average_change, two_hundred_day_average_change_percent FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM hdr) t
WHERE rn = 1
