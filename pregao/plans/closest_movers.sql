-- Closest peers per ticker by the correlation of their common daily returns.
WITH daily AS (
    SELECT ticker, ts::DATE AS day, close FROM price_bars
    WHERE ts >= TIMESTAMP '2023-12-31' AND ts < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, ts::DATE ORDER BY ts DESC, close DESC NULLS LAST) = 1
), steps AS (
    SELECT ticker, day, lag(day) OVER w AS day_before, close / lag(close) OVER w - 1 AS step
    FROM daily WHERE close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY day)
), pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS common_returns, corr(a.step, b.step) AS correlation
    FROM steps a JOIN steps b ON a.day = b.day AND a.day_before = b.day_before AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.step) < max(a.step) AND min(b.step) < max(b.step)
)
SELECT ticker, peer, common_returns, correlation,
       rank() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC) AS place
FROM pairs
QUALIFY place <= 5
