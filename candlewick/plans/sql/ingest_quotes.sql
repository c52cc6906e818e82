-- Usable landed quotes as bars tagged with the exchange symbol, one per (symbol, date, batch).
SELECT DISTINCT u.symbol, q.trade_date, q.open, q.high, q.low, q.close, q.volume, q.batch_id
      FROM quotes q JOIN universe u ON q.ticker = u.vendor_ticker
      WHERE q.open IS NOT NULL AND q.high IS NOT NULL AND q.low IS NOT NULL AND q.close IS NOT NULL
        AND NOT isnan(q.open) AND NOT isnan(q.high) AND NOT isnan(q.low) AND NOT isnan(q.close)
