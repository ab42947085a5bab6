SELECT * FROM ($anomaly_check) WHERE method = 2
