-- Five-row mean and sample standard deviation of the close.
SELECT symbol, trade_date,
       CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS rolling_mean_5,
       CASE WHEN count(close) OVER w = 5 THEN stddev_samp(close) OVER w END AS rolling_std_5
FROM bar_history
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
