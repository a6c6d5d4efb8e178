SELECT n_passengers, count(*) AS trips, avg(total_amount) AS mean_amount, avg(duration_min) AS mean_duration,
       avg(tip) AS mean_tip
FROM t GROUP BY n_passengers ORDER BY n_passengers
