-- Yearly dividends per share from the newest amount payload per ticker, current year 2024.
WITH newest AS (
  SELECT feed, ticker, payload_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, ticker
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM ticker_payloads WHERE feed IN ('amount')) t
  WHERE rn = 1),
arr AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS is_array FROM newest),
el AS (
  SELECT feed, ticker, payload_id, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
        FROM arr WHERE is_array) t),
items AS (
  SELECT feed, ticker, payload_id,
         json_type(e) = 'OBJECT' AS is_obj,
         coalesce(json_type(e -> 'created_at') = 'VARCHAR' AND (e ->> 'created_at') = 'Atual', false) AS is_label,
         CASE WHEN TRY_CAST(e ->> 'created_at' AS DOUBLE) = floor(TRY_CAST(e ->> 'created_at' AS DOUBLE))
              THEN CAST(TRY_CAST(e ->> 'created_at' AS DOUBLE) AS BIGINT) END AS num_year,
         TRY_CAST(e ->> 'price' AS DOUBLE) AS value
  FROM el),
status AS (
  SELECT a.feed, a.ticker, a.payload_id,
         CASE WHEN NOT a.is_array OR coalesce(bool_or(NOT i.is_obj), false) THEN 'bad_body'
              WHEN coalesce(bool_or(NOT i.is_label AND i.num_year IS NULL), false) THEN 'bad_year'
              WHEN coalesce(bool_and(coalesce(i.value = 0, false)) FILTER (WHERE i.ticker IS NOT NULL), true) THEN 'all_zero'
         END AS reason
  FROM arr a LEFT JOIN items i ON i.feed = a.feed AND i.ticker = a.ticker
  GROUP BY a.feed, a.ticker, a.payload_id, a.is_array),
nonzero AS (
  SELECT i.feed, i.ticker, i.payload_id, i.is_label,
         CASE WHEN i.is_label THEN 2024 ELSE i.num_year END AS year, i.value
  FROM items i JOIN status s ON s.feed = i.feed AND s.ticker = i.ticker
  WHERE s.reason IS NULL AND NOT coalesce(i.value = 0, false)),
labelled AS (SELECT feed, ticker FROM nonzero WHERE is_label GROUP BY feed, ticker),
kept AS (
  SELECT DISTINCT n.feed, n.ticker, n.payload_id, n.year, n.value FROM nonzero n
  WHERE n.is_label OR n.year <> 2024
     OR NOT EXISTS (SELECT 1 FROM labelled l WHERE l.feed = n.feed AND l.ticker = n.ticker)),
conflicts AS (SELECT feed, ticker FROM kept GROUP BY feed, ticker, year HAVING count(*) > 1)
SELECT ticker, year, value AS amount FROM kept
WHERE (feed, ticker) NOT IN (SELECT feed, ticker FROM conflicts)
