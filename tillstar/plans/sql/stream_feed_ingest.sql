SELECT file_name, count(*) AS num_lines,
       count(*) FILTER (status = 'accepted') AS accepted_lines,
       count(*) FILTER (status <> 'accepted') AS rejected_lines,
       coalesce(sum(total_amount) FILTER (status = 'accepted'), 0)::DECIMAL(28, 2)
           AS accepted_amount
FROM ($ingest_sales_feed) JOIN (SELECT DISTINCT line_id, file_name FROM sales_feed) USING (line_id)
GROUP BY file_name
