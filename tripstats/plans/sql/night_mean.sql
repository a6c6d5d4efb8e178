WITH per_driver AS (
  SELECT cab_driver_id, count(*) AS n, sum(total_amount) AS s, avg(total_amount) AS m
  FROM t WHERE pickup_time IS DISTINCT FROM 'Day' GROUP BY cab_driver_id
)
SELECT coalesce(sum(n), 0) AS night_trips, sum(s) / sum(n) AS trip_mean, count(*) AS drivers, avg(m) AS driver_mean
FROM per_driver
