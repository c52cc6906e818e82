-- HTTP-200 chain responses of known companies for dates with no stored ratio rows.
SELECT s.symbol, s.snapshot_date, s.fetched_at FROM chain_snapshots s
WHERE s.http_status = 200 AND s.symbol IN (SELECT company FROM pcr_history)
  AND NOT EXISTS (SELECT 1 FROM pcr_history h WHERE h.company = s.symbol AND h.trade_date = s.snapshot_date)
