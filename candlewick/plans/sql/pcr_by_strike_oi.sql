-- Open-interest put/call ratio per symbol, day and strike across expiries; expiry of the first listed leg.
WITH legs AS (SELECT *, CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) AS exp
              FROM (SELECT d.* FROM (SELECT DISTINCT e.*, CAST(try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') AS DATE) AS trade_date
       FROM eod_options e
       WHERE regexp_full_match(split_part(e.file_name, '_', 7), '[0-9]{8}')
         AND try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') IS NOT NULL) d
      WHERE d.instrument = 'OPTSTK' AND d.symbol IN (SELECT symbol FROM universe WHERE in_options)) WHERE option_type IN ('CE', 'PE')),
firsts AS (SELECT symbol, trade_date, arg_min(exp, line_no) AS expiry_date FROM legs GROUP BY 1, 2),
agg AS (SELECT symbol, trade_date, strike,
               sum(CASE WHEN option_type = 'PE' THEN open_interest ELSE 0 END) AS put_contracts,
               sum(CASE WHEN option_type = 'CE' THEN open_interest ELSE 0 END) AS call_contracts
        FROM legs GROUP BY 1, 2, 3)
SELECT a.symbol AS company, a.trade_date, a.strike AS strike_pr, a.put_contracts::BIGINT AS put_contracts,
       a.call_contracts::BIGINT AS call_contracts,
       CASE WHEN a.call_contracts = 0 THEN NULL ELSE a.put_contracts::DOUBLE / a.call_contracts END AS pcr_ratio,
       f.expiry_date
FROM agg a JOIN firsts f USING (symbol, trade_date)
