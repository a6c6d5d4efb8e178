WITH on_time AS (
  SELECT * FROM cab_trips WHERE trip_date IS NOT NULL AND export_ts < CAST(trip_date + 4 AS TIMESTAMP)
), latest AS (
  SELECT * FROM on_time QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_ts DESC) = 1
)
SELECT trip_date, pickup_colombo_id, count(*) AS trips, sum(total_amount) AS revenue, sum(tip) AS tips
FROM latest
WHERE pickup_colombo_id BETWEEN 1 AND 15 AND round_even(dropoff_colombo_id, 0) BETWEEN 0 AND 15
  AND n_passengers >= 1 AND duration_min >= 1 AND tip >= 0 AND total_amount > 0 AND total_amount >= tip
  AND CAST(trip_date + 4 AS TIMESTAMP) <= (SELECT max(export_ts) FROM cab_trips)
GROUP BY trip_date, pickup_colombo_id
