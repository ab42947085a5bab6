WITH runs AS ($logged_runs)
SELECT * FROM ($report_lines)
