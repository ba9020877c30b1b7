-- Which of the four tables list each ticker.
WITH t AS (
  SELECT ticker FROM price_bars UNION SELECT ticker FROM company_metrics
  UNION SELECT ticker FROM dividend_amounts UNION SELECT ticker FROM dividend_yields)
SELECT ticker,
       ticker IN (SELECT ticker FROM price_bars WHERE ticker IS NOT NULL) AS in_bars,
       ticker IN (SELECT ticker FROM company_metrics WHERE ticker IS NOT NULL) AS in_fundamentals,
       ticker IN (SELECT ticker FROM dividend_amounts WHERE ticker IS NOT NULL) AS in_amounts,
       ticker IN (SELECT ticker FROM dividend_yields WHERE ticker IS NOT NULL) AS in_yields
FROM t WHERE ticker IS NOT NULL
