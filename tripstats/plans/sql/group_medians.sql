SELECT segment, pickup_colombo_id, count(*) AS trips, quantile_cont(total_amount, 0.5) AS median_amount
FROM s GROUP BY 1, 2
