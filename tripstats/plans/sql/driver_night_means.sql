SELECT cab_driver_id, count(*) AS night_trips, avg(total_amount) AS mean_amount,
       avg(CAST(gender IS NOT DISTINCT FROM 'M' AS INTEGER)) AS male_share
FROM t WHERE pickup_time IS DISTINCT FROM 'Day' GROUP BY cab_driver_id
