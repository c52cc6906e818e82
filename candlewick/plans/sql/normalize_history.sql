-- Stored bars as the seven canonical columns, rows without a date dropped.
SELECT symbol, trade_date, open, high, low, close, volume FROM bar_history WHERE trade_date IS NOT NULL
