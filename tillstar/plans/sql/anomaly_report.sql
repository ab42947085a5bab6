WITH runs AS (
    SELECT 1 AS run_id, TIMESTAMP '2025-12-07 06:00:00' AS run_at, DATE '2025-12-06' AS check_date
)
SELECT line_no, line FROM ($report_lines) ORDER BY line_no
