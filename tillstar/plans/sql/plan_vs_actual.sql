WITH planned AS (
    SELECT store_id, sale_date, sum(total_amount) AS amount, sum(units_sold) AS units
    FROM ($star_reload)
    GROUP BY ALL
), actual AS (
    SELECT store_id, sale_date, sum(total_amount) AS amount, sum(units_sold) AS units
    FROM fact_sales JOIN stores USING (store_id)
    WHERE sale_date IN (SELECT sale_date FROM planned)
    GROUP BY ALL
)
SELECT store_id, sale_date,
       coalesce(p.amount, 0)::DECIMAL(28, 2) AS planned_revenue,
       coalesce(a.amount, 0)::DECIMAL(28, 2) AS actual_revenue,
       coalesce(p.units, 0)::BIGINT AS planned_units,
       coalesce(a.units, 0)::BIGINT AS actual_units,
       (actual_revenue - planned_revenue)::DECIMAL(28, 2) AS difference,
       CASE WHEN a.store_id IS NULL THEN 'plan_only'
            WHEN p.store_id IS NULL THEN 'actual_only'
            ELSE 'both' END AS presence
FROM planned p FULL JOIN actual a USING (store_id, sale_date)
