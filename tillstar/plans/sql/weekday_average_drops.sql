SELECT * FROM ($anomaly_check) WHERE method = 1
