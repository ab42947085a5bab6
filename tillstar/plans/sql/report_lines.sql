-- The numbered report lines of the rows of "runs".
WITH sales AS (FROM fact_sales),
checked AS (SELECT DISTINCT check_date FROM runs),
alerts AS ($alerts_of_listed_days),
sections AS (SELECT *, unnest([1, 2]) AS method FROM runs),
lines AS (
    SELECT run_id, unnest([1, 2, 8, 9, 18, 19, 30]) AS slot, NULL::BIGINT AS store_id,
           unnest([
               'Anomaly check run at ' || strftime(run_at, '%Y-%m-%d %H:%M:%S'),
               'Checking sales for ' || check_date,
               '',
               'Method 1 - same weekday, last 4 weeks average',
               '',
               'Method 2 - same day last week (' || (check_date - 7) || ')',
               repeat('-', 40)
           ]) AS line
    FROM runs
    UNION ALL
    SELECT run_id, method * 10, store_id,
           CASE WHEN store_id IS NULL THEN 'no anomalies'
                ELSE format('{}: {:,.2f} vs {} {:,.2f} ({:.1f}%)', coalesce(store_name, 'None'),
                            revenue, ['avg', 'last week'][method], baseline, pct_change * 100)
           END
    FROM sections LEFT JOIN alerts USING (check_date, method)
)
SELECT run_id, run_at, check_date,
       row_number() OVER (PARTITION BY run_id ORDER BY slot, store_id)::INT AS line_no, line
FROM lines JOIN runs USING (run_id)
