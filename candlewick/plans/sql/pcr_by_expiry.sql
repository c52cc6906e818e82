-- Traded-volume put/call ratio per symbol, day and expiry listing both sides, rounded to 4 places.
SELECT symbol AS company, trade_date, CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) AS expiry_date,
       sum(CASE WHEN option_type = 'PE' THEN coalesce(traded_volume, 0) ELSE 0 END)::BIGINT AS put_contracts,
       sum(CASE WHEN option_type = 'CE' THEN coalesce(traded_volume, 0) ELSE 0 END)::BIGINT AS call_contracts,
       round(sum(CASE WHEN option_type = 'PE' THEN coalesce(traded_volume, 0) ELSE 0 END)::DOUBLE
             / CASE WHEN sum(CASE WHEN option_type = 'CE' THEN coalesce(traded_volume, 0) ELSE 0 END) = 0 THEN 0.000001
                    ELSE sum(CASE WHEN option_type = 'CE' THEN coalesce(traded_volume, 0) ELSE 0 END)::DOUBLE END, 4)
         AS pcr_ratio
FROM (SELECT d.* FROM (SELECT DISTINCT e.*, CAST(try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') AS DATE) AS trade_date
       FROM eod_options e
       WHERE regexp_full_match(split_part(e.file_name, '_', 7), '[0-9]{8}')
         AND try_strptime(split_part(e.file_name, '_', 7), '%Y%m%d') IS NOT NULL) d
      WHERE d.instrument = 'OPTSTK' AND d.symbol IN (SELECT symbol FROM universe WHERE in_options)) WHERE option_type IN ('CE', 'PE')
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE option_type = 'PE') > 0 AND count(*) FILTER (WHERE option_type = 'CE') > 0
