SELECT sale_date, category,
       trunc(base_min * uplift_min)::INT AS rule_min,
       trunc(base_max * uplift_max)::INT AS rule_max
FROM ($calendar_days) JOIN demand_rules USING (day_type, season, is_festival)
