SELECT demand_id, category, coalesce(rule_min, 1) AS min_units, coalesce(rule_max, 2) AS max_units
FROM demand_lines
LEFT JOIN products USING (product_id)
LEFT JOIN ($daily_demand_rules) USING (sale_date, category)
