SELECT * FROM t WHERE dropoff_colombo_id = 0
