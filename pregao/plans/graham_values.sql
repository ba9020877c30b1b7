-- Typed Graham valuation: one row per distinct snapshot row whose ticker has bars.
WITH lb AS (
  SELECT ticker, close FROM (
    SELECT ticker, close,
           row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1),
cm AS (SELECT DISTINCT * FROM company_metrics),
v AS (
  SELECT cm.ticker, cm.company_name, lb.close,
         coalesce(cm.eps > 0 AND cm.bvps > 0 AND cm.pb > 0 AND cm.pe > 0
                  AND cm.daily_liquidity > 1 AND cm.sector <> 'Tecnologia da Informação', false)
           AS eligible,
         cm.eps, cm.bvps
  FROM cm JOIN lb ON lb.ticker = cm.ticker),
f AS (
  SELECT *, CASE WHEN eligible THEN round(sqrt(22.5 * eps * bvps) * 100) / 100 END AS fair_value
  FROM v),
u AS (
  SELECT *, CASE WHEN fair_value IS NOT NULL AND close <> 0
                 THEN round((fair_value - close) / close * 100 * 100) / 100 END AS up
  FROM f)
SELECT ticker, company_name, close, eligible, fair_value,
       CASE WHEN up = 0 THEN 0.0 ELSE up END AS upside_pct,
       rank() OVER (ORDER BY up DESC NULLS LAST) AS rank
FROM u
