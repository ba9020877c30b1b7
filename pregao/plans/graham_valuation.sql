-- Dashboard Graham report: display text for price, fair value and upside, with rank.
WITH lb AS (
  SELECT ticker, close FROM (
    SELECT ticker, close,
           row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1),
cm AS (SELECT DISTINCT * FROM company_metrics),
v AS (
  SELECT cm.ticker, cm.company_name, lb.close,
         CASE WHEN coalesce(cm.eps > 0 AND cm.bvps > 0 AND cm.pb > 0 AND cm.pe > 0
                  AND cm.daily_liquidity > 1 AND cm.sector <> 'Tecnologia da Informação', false)
              THEN round(sqrt(22.5 * cm.eps * cm.bvps) * 100) / 100 END AS fair
  FROM cm JOIN lb ON lb.ticker = cm.ticker),
u AS (
  SELECT *, CASE WHEN fair IS NOT NULL AND close <> 0
                 THEN round((fair - close) / close * 100 * 100) / 100 END AS up0
  FROM v),
w AS (SELECT *, CASE WHEN up0 = 0 THEN 0.0 ELSE up0 END AS up FROM u)
SELECT ticker,
       ticker || '    -    ' || company_name AS label,
       printf('%.2f', round(close * 100) / 100 + 0.0) AS price,
       CASE WHEN fair IS NULL THEN 'Fundamento não se aplica!'
            ELSE 'R$ ' || printf('%.2f', fair) END AS fair_value,
       CASE WHEN up IS NULL THEN 'Fundamento não se aplica!'
            WHEN up > 0 THEN '+' || printf('%.2f', up) || '%'
            ELSE printf('%.2f', up) || '%' END AS upside,
       rank() OVER (ORDER BY up DESC NULLS LAST) AS rank
FROM w
