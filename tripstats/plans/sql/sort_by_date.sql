SELECT trip_id, trip_date, row_number() OVER (ORDER BY trip_date, trip_id) AS position FROM t
