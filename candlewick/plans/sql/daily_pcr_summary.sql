-- Whole-chain open-interest and traded-volume put/call ratios per symbol and day.
WITH a AS (SELECT symbol, trade_date,
                  sum(CASE WHEN option_type = 'PE' THEN open_interest ELSE 0 END)::BIGINT AS put_oi,
                  sum(CASE WHEN option_type = 'CE' THEN open_interest ELSE 0 END)::BIGINT AS call_oi,
                  sum(CASE WHEN option_type = 'PE' THEN coalesce(traded_volume, 0) ELSE 0 END)::BIGINT AS put_volume,
                  sum(CASE WHEN option_type = 'CE' THEN coalesce(traded_volume, 0) ELSE 0 END)::BIGINT AS call_volume
           FROM (SELECT d.* FROM (SELECT DISTINCT e.*, CAST(try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') AS DATE) AS trade_date
       FROM eod_options e
       WHERE regexp_full_match(split_part(e.file_name, '_', 7), '[0-9]{8}')
         AND try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') IS NOT NULL) d
      WHERE d.instrument = 'OPTSTK' AND d.symbol IN (SELECT symbol FROM universe WHERE in_options)) GROUP BY 1, 2)
SELECT symbol, trade_date, put_oi, call_oi, CASE WHEN call_oi = 0 THEN NULL ELSE put_oi::DOUBLE / call_oi END AS oi_pcr,
       put_volume, call_volume,
       CASE WHEN call_volume = 0 THEN NULL ELSE put_volume::DOUBLE / call_volume END AS volume_pcr
FROM a
