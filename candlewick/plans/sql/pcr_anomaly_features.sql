-- Rolling five-row mean, deviation, z-score of the deviation, spike/dip signal and level flag.
WITH a AS (SELECT *, CASE WHEN count(pcr_ratio) OVER w = 5 THEN avg(pcr_ratio) OVER w END AS pcr_5day_avg
           FROM pcr_history
           WINDOW w AS (PARTITION BY company ORDER BY trade_date, strike_pr ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, pcr_ratio - pcr_5day_avg AS pcr_deviation FROM a),
s AS (SELECT *, CASE WHEN count(pcr_deviation) OVER w = 5 THEN stddev_samp(pcr_deviation) OVER w END AS sd FROM d
      WINDOW w AS (PARTITION BY company ORDER BY trade_date, strike_pr ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT company, trade_date, strike_pr, put_contracts, call_contracts, pcr_ratio, expiry_date, pcr_5day_avg,
       pcr_deviation, CASE WHEN sd >= 1e-12 THEN pcr_deviation / sd END AS pcr_zscore,
       CASE WHEN sd >= 1e-12 AND pcr_deviation / sd > 2 THEN 'SPIKE'
            WHEN sd >= 1e-12 AND pcr_deviation / sd < -2 THEN 'DIP'
            WHEN sd < 1e-12 AND pcr_deviation > 0 THEN 'SPIKE'
            WHEN sd < 1e-12 AND pcr_deviation < 0 THEN 'DIP'
            ELSE 'NORMAL' END AS pcr_spike_dip_signal,
       CASE WHEN pcr_ratio > 1.3 THEN 'HIGH_PCR' WHEN pcr_ratio < 0.7 THEN 'LOW_PCR' ELSE 'NEUTRAL' END AS pcr_flag
FROM s
