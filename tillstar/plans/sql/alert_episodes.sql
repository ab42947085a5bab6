WITH alert_days AS (
    SELECT store_id, check_date, count(*) AS n, min(pct_change) AS worst,
           arg_min(baseline - revenue, method) AS lost
    FROM ($anomaly_backfill)
    GROUP BY ALL
), starts AS (
    SELECT store_id, check_date AS first_day
    FROM alert_days a
    WHERE NOT EXISTS (
        FROM alert_days b WHERE b.store_id = a.store_id AND b.check_date = a.check_date - 1
    )
)
SELECT a.store_id, first_day, max(check_date) AS last_day, sum(n)::BIGINT AS num_alerts,
       min(worst) AS worst_change, sum(lost) AS lost_revenue
FROM alert_days a ASOF JOIN starts s ON a.store_id = s.store_id AND a.check_date >= s.first_day
GROUP BY a.store_id, first_day
