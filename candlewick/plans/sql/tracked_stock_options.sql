-- Stock option rows of tracked symbols, one per (file_name, line_no), dated from the file name.
SELECT file_name, line_no, trade_date, symbol, CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) AS expiry,
       strike, option_type, open_interest, traded_volume
FROM (SELECT d.* FROM (SELECT DISTINCT e.*, CAST(try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') AS DATE) AS trade_date
       FROM eod_options e
       WHERE regexp_full_match(split_part(e.file_name, '_', 7), '[0-9]{8}')
         AND try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') IS NOT NULL) d
      WHERE d.instrument = 'OPTSTK' AND d.symbol IN (SELECT symbol FROM universe WHERE in_options))
