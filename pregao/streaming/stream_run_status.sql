-- Pass or fail per run over all log lines, each (run_id, line_no) counted once.
SELECT run_id, count(*) AS line_count,
       count(*) FILTER (WHERE upper(line) LIKE '%ERRO%') AS error_lines,
       bool_or(upper(line) LIKE '%ERRO%') AS failed,
       min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM (SELECT DISTINCT ON (run_id, line_no) * FROM run_logs) t
GROUP BY run_id
