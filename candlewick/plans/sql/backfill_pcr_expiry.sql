-- Expiry-level features over all landed files: gaps, whole-history z-scores, band flags, labels.
WITH e AS (SELECT symbol AS company, trade_date, CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) AS expiry_date,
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
HAVING count(*) FILTER (WHERE option_type = 'PE') > 0 AND count(*) FILTER (WHERE option_type = 'CE') > 0),
m AS (SELECT *, CASE WHEN count(*) OVER w = 5 THEN avg(pcr_ratio) OVER w END AS mean FROM e
      WINDOW w AS (PARTITION BY company ORDER BY trade_date, expiry_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
v AS (SELECT company, trade_date, expiry_date, put_contracts, call_contracts, pcr_ratio, round(mean, 4) AS pcr_5day_avg,
       round(pcr_ratio - mean, 4) AS pcr_vs_5day_avg, round(abs(round(pcr_ratio - mean, 4)), 4) AS pcr_deviation
FROM m),
s AS (SELECT company, avg(pcr_ratio) AS m, stddev_samp(pcr_ratio) AS sd FROM v GROUP BY company),
z AS (SELECT v.*, CASE WHEN s.sd <> 0 THEN round((v.pcr_ratio - s.m) / s.sd, 4) END AS pcr_zscore
      FROM v JOIN s USING (company)),
f AS (SELECT *, CASE WHEN pcr_ratio > pcr_5day_avg + 0.2 THEN '1' WHEN pcr_ratio < pcr_5day_avg - 0.2 THEN '-1'
                     ELSE '0' END AS pcr_flag FROM z)
SELECT trade_date, expiry_date, company, put_contracts, call_contracts, pcr_ratio, pcr_5day_avg, pcr_vs_5day_avg,
       pcr_zscore,
       CASE WHEN pcr_zscore > 1 THEN 'Spike' WHEN pcr_zscore < -1 THEN 'Dip' ELSE 'Normal' END AS pcr_spike_dip_signal,
       pcr_deviation, pcr_flag,
       CASE WHEN pcr_ratio > 1.2 AND pcr_flag = '1' THEN 'sell' WHEN pcr_ratio < 0.8 AND pcr_flag = '-1' THEN 'buy'
            ELSE 'hold' END AS label
FROM f
