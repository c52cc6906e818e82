-- Twenty-row mean plus and minus two population standard deviations of the close.
SELECT symbol, trade_date,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_pop(close) OVER w END AS boll_upper,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_pop(close) OVER w END AS boll_lower
FROM bar_history
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
