-- Ratio z-score against the company's whole stored history, title-case spike/dip labels.
WITH s AS (SELECT company, avg(pcr_ratio) AS m, stddev_samp(pcr_ratio) AS sd FROM pcr_history GROUP BY company),
z AS (SELECT h.company, h.trade_date, h.strike_pr, h.pcr_ratio,
             CASE WHEN s.sd <> 0 THEN round((h.pcr_ratio - s.m) / s.sd, 4) END AS pcr_zscore
      FROM pcr_history h JOIN s USING (company))
SELECT *, CASE WHEN pcr_zscore > 1 THEN 'Spike' WHEN pcr_zscore < -1 THEN 'Dip' ELSE 'Normal' END AS pcr_spike_dip_signal
FROM z
