-- Stored bars merged with all usable quotes: a quote beats a stored bar, the highest batch wins.
WITH usable AS (SELECT DISTINCT u.symbol, q.trade_date, q.open, q.high, q.low, q.close, q.volume, q.batch_id
      FROM quotes q JOIN universe u ON q.ticker = u.vendor_ticker
      WHERE q.open IS NOT NULL AND q.high IS NOT NULL AND q.low IS NOT NULL AND q.close IS NOT NULL
        AND NOT isnan(q.open) AND NOT isnan(q.high) AND NOT isnan(q.low) AND NOT isnan(q.close)),
everything AS (
  SELECT symbol, trade_date, open, high, low, close, volume, 0 AS prio, -1 AS batch_id FROM bar_history
  UNION ALL
  SELECT symbol, trade_date, open, high, low, close, volume, 1 AS prio, batch_id FROM usable),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY prio DESC, batch_id DESC) AS rn
           FROM everything)
SELECT symbol, trade_date, open, high, low, close, volume FROM ranked WHERE rn = 1
