SELECT * FROM t ORDER BY trip_id LIMIT 5
