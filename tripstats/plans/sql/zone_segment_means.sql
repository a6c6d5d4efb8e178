SELECT segment, pickup_colombo_id, count(*) AS trips, avg(total_amount) AS mean_amount FROM s GROUP BY 1, 2
