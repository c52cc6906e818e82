-- Floor-trader pivot and three resistance/support levels of each bar.
SELECT symbol, trade_date, p AS pivot, 2 * p - low AS r1, 2 * p - high AS s1, p + (high - low) AS r2,
       p - (high - low) AS s2, high + 2 * (p - low) AS r3, low - 2 * (high - p) AS s3
FROM (SELECT *, (high + low + close) / 3 AS p FROM bar_history)
