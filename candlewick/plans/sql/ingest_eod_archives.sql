-- Rows of every validly named file for tracked symbols, futures included.
SELECT file_name, line_no, trade_date, instrument, symbol AS company, option_type,
       CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) AS expiry_date, strike, open_interest, traded_volume
FROM (SELECT DISTINCT e.*, CAST(try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') AS DATE) AS trade_date
       FROM eod_options e
       WHERE regexp_full_match(split_part(e.file_name, '_', 7), '[0-9]{8}')
         AND try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') IS NOT NULL) WHERE symbol IN (SELECT symbol FROM universe WHERE in_options)
