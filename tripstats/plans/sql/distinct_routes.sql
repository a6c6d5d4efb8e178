SELECT count(*) AS routes FROM (SELECT DISTINCT pickup_colombo_id, dropoff_colombo_id FROM t)
