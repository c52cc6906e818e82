-- Band flag against the five-row mean and the trade label built on it.
WITH a AS (SELECT *, CASE WHEN count(pcr_ratio) OVER w = 5 THEN avg(pcr_ratio) OVER w END AS pcr_5day_avg
           FROM pcr_history
           WINDOW w AS (PARTITION BY company ORDER BY trade_date, strike_pr ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
f AS (SELECT company, trade_date, strike_pr, pcr_ratio, pcr_5day_avg,
             CASE WHEN pcr_ratio > pcr_5day_avg + 0.2 THEN '1' WHEN pcr_ratio < pcr_5day_avg - 0.2 THEN '-1'
                  ELSE '0' END AS band_flag FROM a)
SELECT *, CASE WHEN pcr_ratio > 1.2 AND band_flag = '1' THEN 'sell' WHEN pcr_ratio < 0.8 AND band_flag = '-1' THEN 'buy'
               ELSE 'hold' END AS label
FROM f
