-- Yearly income totals per ticker from the newest income payloads, with margin and growth.
WITH inc AS (
WITH newest AS (
  SELECT ticker, body FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM ticker_payloads WHERE feed = 'income') t
  WHERE rn = 1),
arr AS (SELECT * FROM newest WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)),
el AS (SELECT ticker, body, json_extract(body, '$[' || i || ']') AS e
       FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM arr) t),
good AS (SELECT ticker FROM el GROUP BY ticker HAVING bool_and(json_type(e) = 'OBJECT'))
SELECT ticker,
       CASE WHEN TRY_CAST(e ->> 'year' AS DOUBLE) = floor(TRY_CAST(e ->> 'year' AS DOUBLE))
            THEN CAST(TRY_CAST(e ->> 'year' AS DOUBLE) AS BIGINT) END AS year,
       CASE WHEN TRY_CAST(e ->> 'quarter' AS DOUBLE) = floor(TRY_CAST(e ->> 'quarter' AS DOUBLE))
            THEN CAST(TRY_CAST(e ->> 'quarter' AS DOUBLE) AS BIGINT) END AS quarter,
       TRY_CAST(e ->> 'receitaLiquida' AS DOUBLE) AS net_revenue,
       TRY_CAST(e ->> 'despesas' AS DOUBLE) AS expenses,
       TRY_CAST(e ->> 'lucroLiquido' AS DOUBLE) AS net_income,
       TRY_CAST(e ->> 'margemBruta' AS DOUBLE) AS gross_margin,
       TRY_CAST(e ->> 'margemEbitda' AS DOUBLE) AS ebitda_margin,
       TRY_CAST(e ->> 'margemEbit' AS DOUBLE) AS ebit_margin,
       TRY_CAST(e ->> 'margemLiquida' AS DOUBLE) AS net_margin
FROM el WHERE ticker IN (SELECT ticker FROM good)
),
q AS (SELECT ticker, year, quarter, max(net_revenue) AS net_revenue, max(net_income) AS net_income
      FROM inc WHERE year IS NOT NULL AND quarter IS NOT NULL GROUP BY ticker, year, quarter),
y AS (SELECT ticker, year, count(*) AS quarters, sum(net_revenue ORDER BY quarter) AS net_revenue,
             sum(net_income ORDER BY quarter) AS net_income
      FROM q GROUP BY ticker, year),
g AS (SELECT *, lag(net_income) OVER (PARTITION BY ticker ORDER BY year) AS prev FROM y)
SELECT ticker, year, quarters, net_revenue, net_income,
       round(net_income / nullif(net_revenue, 0) * 100 * 100) / 100 + 0.0 AS net_margin_pct,
       CASE WHEN prev > 0 THEN round((net_income - prev) / prev * 100 * 100) / 100 + 0.0 END
         AS income_growth_pct
FROM g
