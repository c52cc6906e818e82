-- Simple and log return against the previous stored row.
SELECT symbol, trade_date, close / prev - 1 AS daily_return, ln(close / prev) AS log_return
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM bar_history)
