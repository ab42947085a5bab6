WITH thresholds AS (SELECT unnest(range(10, 101, 10))::INT AS threshold_pct), flagged AS (
    SELECT threshold_pct, check_date, store_id, sum(method) AS methods
    FROM ($revenue_changes) JOIN thresholds ON pct_change <= -threshold_pct::DOUBLE / 100
    GROUP BY ALL
)
SELECT threshold_pct,
       count(*) FILTER (methods = 1) AS only_method_1,
       count(*) FILTER (methods = 2) AS only_method_2,
       count(*) FILTER (methods = 3) AS both_methods,
       count(DISTINCT check_date) AS days_alerted
FROM thresholds LEFT JOIN flagged USING (threshold_pct)
GROUP BY threshold_pct
