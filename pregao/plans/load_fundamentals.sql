-- Fundamentals snapshot: usable records of the accepted runs with the newest run time.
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
  FROM pages p GROUP BY p.run_id),
chosen AS (SELECT run_id FROM gate WHERE records > 10
           AND run_at = (SELECT max(run_at) FROM gate WHERE records > 10))
SELECT CASE WHEN TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'companyid')[1] || '"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'companyid')[1] || '"') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'companyid')[1] || '"') AS DOUBLE) AS BIGINT) END AS company_id,
       json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'companyname')[1] || '"') AS company_name,
       json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'ticker')[1] || '"') AS ticker,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'price')[1] || '"') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_l')[1] || '"') AS DOUBLE) AS pe,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_vp')[1] || '"') AS DOUBLE) AS pb,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_ebit')[1] || '"') AS DOUBLE) AS p_ebit,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_ativo')[1] || '"') AS DOUBLE) AS p_assets,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'ev_ebit')[1] || '"') AS DOUBLE) AS ev_ebit,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'margembruta')[1] || '"') AS DOUBLE) AS gross_margin,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'margemebit')[1] || '"') AS DOUBLE) AS ebit_margin,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'margemliquida')[1] || '"') AS DOUBLE) AS net_margin,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_sr')[1] || '"') AS DOUBLE) AS p_sales,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_capitalgiro')[1] || '"') AS DOUBLE) AS p_working_capital,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'p_ativocirculante')[1] || '"') AS DOUBLE) AS p_current_assets,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'giroativos')[1] || '"') AS DOUBLE) AS asset_turnover,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'roe')[1] || '"') AS DOUBLE) AS roe,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'roa')[1] || '"') AS DOUBLE) AS roa,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'roic')[1] || '"') AS DOUBLE) AS roic,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'dividaliquidapatrimonioliquido')[1] || '"') AS DOUBLE) AS net_debt_equity,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'dividaliquidaebit')[1] || '"') AS DOUBLE) AS net_debt_ebit,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'pl_ativo')[1] || '"') AS DOUBLE) AS equity_assets,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'passivo_ativo')[1] || '"') AS DOUBLE) AS liabilities_assets,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'liquidezcorrente')[1] || '"') AS DOUBLE) AS current_ratio,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'peg_ratio')[1] || '"') AS DOUBLE) AS peg_ratio,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'receitas_cagr5')[1] || '"') AS DOUBLE) AS revenue_cagr5,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'liquidezmediadiaria')[1] || '"') AS DOUBLE) AS daily_liquidity,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'vpa')[1] || '"') AS DOUBLE) AS bvps,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'lpa')[1] || '"') AS DOUBLE) AS eps,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'valormercado')[1] || '"') AS DOUBLE) AS market_cap,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'segmentid')[1] || '"') AS DOUBLE) AS segment_id,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'sectorid')[1] || '"') AS DOUBLE) AS sector_id,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'subsectorid')[1] || '"') AS DOUBLE) AS subsector_id,
       json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'subsectorname')[1] || '"') AS subsector,
       json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'segmentname')[1] || '"') AS segment,
       json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'sectorname')[1] || '"') AS sector,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'lucros_cagr5')[1] || '"') AS DOUBLE) AS earnings_cagr5,
       TRY_CAST(json_extract_string(e, '$."' || list_filter(ks, lambda k: lower(k) = 'dy')[1] || '"') AS DOUBLE) AS dividend_yield
FROM usable WHERE run_id IN (SELECT run_id FROM chosen)
