SELECT sale_date,
       CASE WHEN isodow(sale_date) = 5 THEN 'friday'
            WHEN isodow(sale_date) > 5 THEN 'weekend'
            ELSE 'weekday' END AS day_type,
       month(sale_date) IN (10, 11) OR strftime(sale_date, '%m-%d') NOT BETWEEN '01-06' AND '12-19'
           AS is_festival,
       CASE WHEN month(sale_date) BETWEEN 4 AND 6 THEN 'summer'
            WHEN month(sale_date) BETWEEN 2 AND 10 THEN 'normal'
            ELSE 'winter' END AS season,
       (if(day_type = 'weekend', 800000, 400000) * if(is_festival, 1.5, 1))::DECIMAL(18, 2)
           AS min_cap,
       (CASE day_type WHEN 'weekend' THEN 2000000 WHEN 'friday' THEN 900000 ELSE 1200000 END
        * if(is_festival, 2.5, 1))::DECIMAL(18, 2) AS max_cap
FROM (
    SELECT sale_date FROM fact_sales
    UNION SELECT sale_date FROM demand_lines
    UNION SELECT DATE '2026-01-01' + unnest(range(7))::INT
)
WHERE sale_date IS NOT NULL
