-- Weekdays after the last stored ratio date, up to the run date, without a landed exchange file.
WITH last AS (SELECT coalesce(max(trade_date), DATE '2020-01-01') AS d FROM pcr_history),
days AS (SELECT CAST(g AS DATE) AS session_date
         FROM last, generate_series(last.d + INTERVAL 1 DAY, TIMESTAMP '2024-06-28', INTERVAL 1 DAY) t(g)),
landed AS (SELECT DISTINCT CAST(try_strptime(split_part(file_name, '_', 7), '%Y%m%d') AS DATE) AS session_date
           FROM eod_options WHERE regexp_full_match(split_part(file_name, '_', 7), '[0-9]{8}'))
SELECT session_date FROM days
WHERE dayofweek(session_date) NOT IN (0, 6) AND session_date NOT IN (SELECT session_date FROM landed WHERE session_date IS NOT NULL)
