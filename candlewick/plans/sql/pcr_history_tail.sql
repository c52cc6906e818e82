-- Last four stored ratio rows per company in (date, strike) order.
SELECT company, trade_date, strike_pr, put_contracts, call_contracts, pcr_ratio, expiry_date
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY trade_date DESC, strike_pr DESC) AS r
      FROM pcr_history) WHERE r <= 4
