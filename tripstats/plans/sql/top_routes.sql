-- The ten most frequent routes, ranked; ties by smaller pickup, then smaller drop-off.
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_colombo_id, dropoff_colombo_id) AS INTEGER) AS route_rank,
       pickup_colombo_id, dropoff_colombo_id,
       CAST(pickup_colombo_id AS VARCHAR) || ' → ' || CAST(dropoff_colombo_id AS VARCHAR) AS route_label,
       trips, mean_amount, mean_duration, mean_tip
FROM (SELECT pickup_colombo_id, dropoff_colombo_id, count(*) AS trips, avg(total_amount) AS mean_amount,
             avg(duration_min) AS mean_duration, avg(tip) AS mean_tip
      FROM t GROUP BY 1, 2)
ORDER BY trips DESC, pickup_colombo_id, dropoff_colombo_id LIMIT 10
