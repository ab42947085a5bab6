SELECT store_id, days_found, trailing_avg
FROM ($weekday_comparisons)
WHERE check_date = DATE '2025-12-06'
