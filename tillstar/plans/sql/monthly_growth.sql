WITH grid AS (
    SELECT category,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
               AS month
    FROM (SELECT DISTINCT category FROM products)
), sold AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS month, sum(total_amount) AS revenue
    FROM fact_sales JOIN products USING (product_id)
    GROUP BY ALL
), series AS (
    SELECT g.category, g.month, coalesce(s.revenue, 0)::DECIMAL(28, 2) AS revenue
    FROM grid g LEFT JOIN sold s ON g.category IS NOT DISTINCT FROM s.category AND g.month = s.month
), compared AS (
    SELECT *, lag(revenue) OVER w AS last_month, lag(revenue, 12) OVER w AS last_year
    FROM series
    WINDOW w AS (PARTITION BY category ORDER BY month)
)
SELECT category, month, revenue,
       CASE WHEN last_month > 0 THEN (revenue - last_month)::DOUBLE / last_month END AS mom_change,
       CASE WHEN last_year > 0 THEN (revenue - last_year)::DOUBLE / last_year END AS yoy_change,
       sum(revenue) OVER (PARTITION BY category, year(month) ORDER BY month)::DECIMAL(28, 2)
           AS ytd_revenue
FROM compared
