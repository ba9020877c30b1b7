-- Quote payloads without a usable bar, with the first reason that applies.
WITH p AS (
  SELECT payload_id, run_id, ticker, http_status, body,
         coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AS is_object
  FROM quote_payloads),
r AS (
  SELECT *, CASE WHEN is_object THEN json_extract(body, '$.results') END AS res FROM p),
f AS (
  SELECT *, CASE WHEN json_type(res) = 'ARRAY' THEN json_array_length(res) ELSE 0 END AS n_results,
         json_extract(json_extract(res, '$[0]'), '$.historicalDataPrice') AS hdp
  FROM r),
usable AS (
  SELECT DISTINCT payload_id FROM (
    SELECT payload_id, json_extract(hdp, '$[' || unnest(range(CAST(json_array_length(hdp) AS BIGINT))) || ']') AS bar
    FROM f WHERE json_type(hdp) = 'ARRAY') t
  WHERE json_type(bar) = 'OBJECT'
    AND json_exists(bar, '$.date') AND json_exists(bar, '$.open') AND json_exists(bar, '$.high')
    AND json_exists(bar, '$.low') AND json_exists(bar, '$.close')
    AND json_exists(bar, '$.volume') AND json_exists(bar, '$.adjustedClose')
    AND TRY_CAST(bar ->> 'date' AS DOUBLE) IS NOT NULL)
SELECT payload_id, run_id, ticker, http_status,
       CASE WHEN NOT is_object THEN 'bad_body'
            WHEN n_results = 0 THEN 'no_results'
            ELSE 'no_bars' END AS reason
FROM f
WHERE payload_id NOT IN (SELECT payload_id FROM usable)
