-- Ratio z-score against its own five-row mean and sample spread.
WITH s AS (SELECT *, CASE WHEN count(pcr_ratio) OVER w = 5 THEN avg(pcr_ratio) OVER w END AS m,
                  CASE WHEN count(pcr_ratio) OVER w = 5 THEN stddev_samp(pcr_ratio) OVER w END AS sd
           FROM pcr_history
           WINDOW w AS (PARTITION BY company ORDER BY trade_date, strike_pr ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
z AS (SELECT company, trade_date, strike_pr, pcr_ratio,
             CASE WHEN sd >= 1e-12 THEN (pcr_ratio - m) / sd END AS pcr_zscore FROM s)
SELECT *, CASE WHEN pcr_zscore > 2 THEN 'SPIKE' WHEN pcr_zscore < -2 THEN 'DIP' ELSE 'NORMAL' END AS pcr_spike_dip_signal
FROM z
