-- Graham condition flags for every distinct snapshot row.
WITH f AS (
  SELECT ticker, company_id,
         coalesce(eps > 0, false) AS eps_ok,
         coalesce(bvps > 0, false) AS bvps_ok,
         coalesce(pb > 0, false) AS pb_ok,
         coalesce(pe > 0, false) AS pe_ok,
         coalesce(daily_liquidity > 1, false) AS liquidity_ok,
         coalesce(sector <> 'Tecnologia da Informação', false) AS sector_ok
  FROM (SELECT DISTINCT * FROM company_metrics) d)
SELECT *, eps_ok AND bvps_ok AND pb_ok AND pe_ok AND liquidity_ok AND sector_ok AS eligible,
       CAST((NOT eps_ok)::INT + (NOT bvps_ok)::INT + (NOT pb_ok)::INT + (NOT pe_ok)::INT
            + (NOT liquidity_ok)::INT + (NOT sector_ok)::INT AS BIGINT) AS failed
FROM f
