-- Pass or fail per loading run: failed when any upper-cased line contains ERRO.
SELECT run_id, count(*) AS line_count,
       count(*) FILTER (WHERE upper(line) LIKE '%ERRO%') AS error_lines,
       bool_or(upper(line) LIKE '%ERRO%') AS failed,
       min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM run_logs GROUP BY run_id
