-- Five best Graham upsides per sector (ties at the cut kept).
WITH lb AS (
  SELECT ticker, close FROM (
    SELECT ticker, close,
           row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1),
cm AS (SELECT DISTINCT * FROM company_metrics),
v AS (
  SELECT cm.sector, cm.ticker, lb.close,
         round(sqrt(22.5 * cm.eps * cm.bvps) * 100) / 100 AS fair
  FROM cm JOIN lb ON lb.ticker = cm.ticker
  WHERE cm.eps > 0 AND cm.bvps > 0 AND cm.pb > 0 AND cm.pe > 0 AND cm.daily_liquidity > 1
    AND cm.sector <> 'Tecnologia da Informação'),
u AS (SELECT sector, ticker, round((fair - close) / close * 100 * 100) / 100 + 0.0 AS upside_pct
      FROM v WHERE close <> 0 AND close IS NOT NULL)
SELECT * FROM (
  SELECT sector, ticker, upside_pct,
         rank() OVER (PARTITION BY sector ORDER BY upside_pct DESC) AS sector_rank
  FROM u) r
WHERE sector_rank <= 5
