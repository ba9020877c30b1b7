-- Typed Barsi valuation, target yield 6%, current year 2024.
WITH lb AS (
  SELECT ticker, close FROM (
    SELECT ticker, close,
           row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE ts IS NOT NULL) t WHERE rn = 1),
span AS (SELECT ticker, max(year) - min(year) >= 5 AS long_history
         FROM dividend_amounts GROUP BY ticker),
listed AS (SELECT ticker, min(company_name) AS company_name,
                  coalesce(bool_or(price > 0 AND sector IS NOT NULL), false) AS priced
           FROM company_metrics WHERE ticker IS NOT NULL GROUP BY ticker),
yv AS (SELECT ticker, year, max(amount) AS amount FROM dividend_amounts
       WHERE year BETWEEN 2020 AND 2024 GROUP BY ticker, year),
spine AS (SELECT s.ticker, y.year FROM span s CROSS JOIN range(2020, 2025) y(year)),
filled AS (SELECT sp.ticker, sp.year,
                  CASE WHEN yv.ticker IS NULL THEN 0.0 ELSE yv.amount END AS amount
           FROM spine sp LEFT JOIN yv ON yv.ticker = sp.ticker AND yv.year = sp.year),
sums AS (SELECT ticker, sum(amount ORDER BY year) AS s FROM filled GROUP BY ticker),
base AS (SELECT s.ticker, s.long_history, lb.close, su.s
         FROM span s JOIN listed l ON l.ticker = s.ticker
         JOIN lb ON lb.ticker = s.ticker JOIN sums su ON su.ticker = s.ticker
         WHERE NOT s.long_history OR l.priced),
calc AS (SELECT ticker, close, long_history,
                CASE WHEN long_history THEN s END AS five_year_sum,
                CASE WHEN long_history THEN s / 5 / (6.0 / 100) END AS ceiling
         FROM base),
up AS (SELECT *, CASE WHEN NOT long_history THEN NULL
                      WHEN five_year_sum > 0 AND close > 0
                      THEN round((ceiling - close) / close * 100 * 100) / 100
                      ELSE 0.0 END AS u
       FROM calc)
SELECT ticker, close, long_history, five_year_sum, ceiling,
       CASE WHEN u = 0 THEN 0.0 ELSE u END AS upside_pct,
       CASE WHEN long_history THEN rank() OVER (PARTITION BY long_history ORDER BY u DESC)
            ELSE 999999 END AS rank
FROM up
