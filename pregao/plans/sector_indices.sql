-- Equal-weighted daily index per sector, 100 before its first day.
WITH daily AS (
    SELECT ticker, ts::DATE AS day, close FROM price_bars
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, ts::DATE ORDER BY ts DESC, close DESC NULLS LAST) = 1
), steps AS (
    SELECT ticker, day, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS step
    FROM daily WHERE close > 0
), sectors AS (
    SELECT ticker, min(trim(lower(strip_accents(sector)), E' \t\n\r')) AS sector
    FROM company_metrics WHERE ticker IS NOT NULL GROUP BY ticker
), means AS (
    SELECT sector, day, count(*) AS tickers, avg(step) AS step
    FROM steps LEFT JOIN sectors USING (ticker)
    WHERE step IS NOT NULL GROUP BY ALL
)
SELECT sector, day, tickers, step * 100 AS return_pct,
       100 * exp(sum(ln(1 + step)) OVER (PARTITION BY sector ORDER BY day)) AS level
FROM means
