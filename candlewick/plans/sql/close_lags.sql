-- Close one, three, five and ten stored rows earlier.
SELECT symbol, trade_date, lag(close, 1) OVER w AS lag_1d, lag(close, 3) OVER w AS lag_3d,
       lag(close, 5) OVER w AS lag_5d, lag(close, 10) OVER w AS lag_10d
FROM bar_history WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
