SELECT region, check_date, count(*) AS stores_checked,
       count(*) FILTER (pct_change <= -0.3::DOUBLE) AS stores_alerted,
       sum(baseline - revenue) FILTER (pct_change <= -0.3::DOUBLE) AS lost_revenue
FROM ($revenue_changes) JOIN stores USING (store_id)
WHERE method = 1 AND region IS NOT NULL
GROUP BY region, check_date
HAVING stores_alerted >= 2 AND 2 * stores_alerted >= stores_checked
