WITH days AS (
    SELECT day::DATE AS check_date, count(run_id) AS num_runs, max(run_at) AS last_run_at
    FROM generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN ($logged_runs) runs ON runs.check_date = day::DATE
    GROUP BY day
)
SELECT check_date, num_runs, last_run_at,
       count(*) FILTER (sale_date = check_date) AS late_rows,
       count(*) FILTER (sale_date < check_date) AS late_baseline_rows,
       CASE WHEN num_runs = 0 THEN 'unchecked' WHEN count(sale_date) > 0 THEN 'stale'
            ELSE 'current' END AS status
FROM days
LEFT JOIN fact_sales ON check_date - sale_date IN (0, 7, 14, 21, 28) AND loaded_at > last_run_at
GROUP BY check_date, num_runs, last_run_at
