SELECT trip_id, total_amount - tip AS fare FROM t
