SELECT run_id, run_at,
       CASE WHEN date_arg IS NULL THEN run_at::DATE
            WHEN regexp_full_match(date_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND date_arg NOT LIKE '0000%' THEN TRY_CAST(date_arg AS DATE)
       END - 1 AS check_date
FROM check_runs
WHERE check_date IS NOT NULL
