-- Trading days (rows from at least 10% of tickers) strictly inside a ticker's span without a bar.
WITH days AS (SELECT DISTINCT ticker, CAST(ts AS DATE) AS day FROM price_bars WHERE ts IS NOT NULL),
cal AS (SELECT day FROM days GROUP BY day
        HAVING count(*) >= 0.10 * (SELECT count(DISTINCT ticker) FROM days)),
spans AS (SELECT ticker, min(day) AS f, max(day) AS l FROM days GROUP BY ticker)
SELECT s.ticker, c.day FROM spans s JOIN cal c ON c.day > s.f AND c.day < s.l
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.ticker = s.ticker AND d.day = c.day)
