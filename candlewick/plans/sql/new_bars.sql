-- Usable landed bars after each symbol's last stored date, up to the run date.
WITH usable AS (SELECT DISTINCT u.symbol, q.trade_date, q.open, q.high, q.low, q.close, q.volume, q.batch_id
      FROM quotes q JOIN universe u ON q.ticker = u.vendor_ticker
      WHERE q.open IS NOT NULL AND q.high IS NOT NULL AND q.low IS NOT NULL AND q.close IS NOT NULL
        AND NOT isnan(q.open) AND NOT isnan(q.high) AND NOT isnan(q.low) AND NOT isnan(q.close)),
marks AS (SELECT symbol, max(trade_date) AS last_date FROM bar_history GROUP BY symbol)
SELECT q.symbol, q.trade_date, q.open, q.high, q.low, q.close, q.volume, q.batch_id
FROM usable q JOIN marks m ON q.symbol = m.symbol
WHERE q.trade_date > m.last_date AND q.trade_date <= DATE '2024-06-28'
