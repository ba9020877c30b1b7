-- Distinct snapshot tickers with their company and row counts.
SELECT ticker, count(DISTINCT company_id) AS companies, count(*) AS rows
FROM company_metrics WHERE ticker IS NOT NULL GROUP BY ticker
