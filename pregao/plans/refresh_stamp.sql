-- Time of the newest accepted screener run, in whole seconds.
WITH pages AS (
  SELECT page_id, run_id, run_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
         AND coalesce(CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.list')) = 'ARRAY' END, false)
           AS good
  FROM screener_pages),
el AS (
  SELECT page_id, run_id, run_at, CAST(i + 1 AS BIGINT) AS position,
         json_extract(json_extract(body, '$.list'), '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(json_extract(body, '$.list')) AS BIGINT))) AS i
        FROM pages WHERE good) t),
rec AS (
  SELECT *, json_type(e) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_keys(e) END AS ks
  FROM el),
usable AS (
  SELECT * FROM rec
  WHERE is_obj AND len(list_distinct(list_transform(ks, lambda k: lower(k)))) = len(ks)),
gate AS (
  SELECT p.run_id, max(p.run_at) AS run_at, count(DISTINCT p.page_id) AS pages,
         count(DISTINCT p.page_id) FILTER (WHERE NOT p.good) AS bad_pages,
         (SELECT count(*) FROM usable u WHERE u.run_id = p.run_id) AS records
  FROM pages p GROUP BY p.run_id)
SELECT date_trunc('second', max(run_at)) AS refreshed_at FROM gate WHERE records > 10
HAVING max(run_at) IS NOT NULL
