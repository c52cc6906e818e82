-- Five-row sample standard deviation of daily returns.
SELECT symbol, trade_date,
       CASE WHEN count(r) OVER w = 5 THEN stddev_samp(r) OVER w END AS volatility_5
FROM (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r FROM bar_history)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
