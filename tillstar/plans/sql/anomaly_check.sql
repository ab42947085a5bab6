SELECT * FROM ($anomaly_backfill) WHERE check_date = DATE '2025-12-06' ORDER BY method, store_id
