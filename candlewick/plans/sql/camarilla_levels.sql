-- Camarilla levels around each bar's close.
SELECT symbol, trade_date,
       close + (high - low) * 1.1::DOUBLE / 12 AS cam_r1, close + (high - low) * 1.1::DOUBLE / 6 AS cam_r2,
       close + (high - low) * 1.1::DOUBLE / 4 AS cam_r3, close + (high - low) * 1.1::DOUBLE / 2 AS cam_r4,
       close - (high - low) * 1.1::DOUBLE / 12 AS cam_s1, close - (high - low) * 1.1::DOUBLE / 6 AS cam_s2,
       close - (high - low) * 1.1::DOUBLE / 4 AS cam_s3, close - (high - low) * 1.1::DOUBLE / 2 AS cam_s4
FROM bar_history
