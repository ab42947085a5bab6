$anomaly_backfill
