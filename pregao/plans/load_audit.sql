-- Row and column count of each stored table.
SELECT 'price_bars' AS table_name, (SELECT count(*) FROM price_bars) AS row_count, 8 AS column_count
UNION ALL SELECT 'company_metrics', (SELECT count(*) FROM company_metrics), 38
UNION ALL SELECT 'screener_pages', (SELECT count(*) FROM screener_pages), 6
UNION ALL SELECT 'quote_payloads', (SELECT count(*) FROM quote_payloads), 6
UNION ALL SELECT 'ticker_payloads', (SELECT count(*) FROM ticker_payloads), 7
UNION ALL SELECT 'dividend_amounts', (SELECT count(*) FROM dividend_amounts), 3
UNION ALL SELECT 'dividend_yields', (SELECT count(*) FROM dividend_yields), 3
UNION ALL SELECT 'run_logs', (SELECT count(*) FROM run_logs), 4
