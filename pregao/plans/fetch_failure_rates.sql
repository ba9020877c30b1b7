-- Unusable responses, non-200 answers and their rate per loading run.
WITH q AS (
  SELECT run_id, 'quote' AS feed, fetched_at, http_status,
         NOT coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                           AND json_type(json_extract(body, '$.results')) = 'ARRAY'
                           THEN json_array_length(json_extract(body, '$.results')) > 0 END, false)
           AS bad
  FROM quote_payloads),
t AS (
  SELECT run_id, feed, fetched_at, http_status,
         NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS bad
  FROM ticker_payloads),
u AS (SELECT * FROM q UNION ALL SELECT * FROM t)
SELECT run_id,
       CASE WHEN bool_or(feed = 'quote') THEN 'quote' ELSE min(feed) END AS feed,
       count(*) AS payloads, count(*) FILTER (WHERE bad) AS unusable,
       count(*) FILTER (WHERE http_status <> 200) AS non_200,
       count(*) FILTER (WHERE bad) / count(*) AS unusable_rate,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM u GROUP BY run_id
