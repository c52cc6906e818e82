-- Last stored date per symbol, next date to fetch, and whether it is past the run date.
SELECT symbol, max(trade_date) AS last_date, CAST(max(trade_date) + 1 AS DATE) AS fetch_from,
       max(trade_date) + 1 > DATE '2024-06-28' AS up_to_date
FROM bar_history GROUP BY symbol
