SELECT * FROM ($revenue_changes) WHERE pct_change <= -0.3::DOUBLE
