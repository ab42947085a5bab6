SELECT sale_date, store_id, product_id, total_amount, day_type, is_festival, season
FROM fact_sales LEFT JOIN ($calendar_days) USING (sale_date)
