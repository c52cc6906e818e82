-- Fibonacci levels around each bar's close.
SELECT symbol, trade_date,
       close + 0.236::DOUBLE * (high - low) AS fib_r1, close + 0.382::DOUBLE * (high - low) AS fib_r2,
       close + 0.618::DOUBLE * (high - low) AS fib_r3, close - 0.236::DOUBLE * (high - low) AS fib_s1,
       close - 0.382::DOUBLE * (high - low) AS fib_s2, close - 0.618::DOUBLE * (high - low) AS fib_s3
FROM bar_history
