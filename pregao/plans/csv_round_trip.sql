-- The fundamentals snapshot itself: the CSV round trip must lose nothing.
SELECT * FROM company_metrics
